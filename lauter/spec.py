"""Dataset configuration shared by all layers, and the spec for the brewery dataset."""

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType, TimestampType

STAGES = ("before", "after")


@dataclass(frozen=True)
class RepairRule:
    """Replace every occurrence of `find` in one column, before or after the column is normalized.

    `find` and `replace` are literal strings unless `regex` is set. Matching is case-sensitive.
    """

    column: str
    find: str
    replace: str
    stage: str = "after"
    regex: bool = False

    def __post_init__(self) -> None:
        if self.stage not in STAGES:
            raise ValueError(f"stage must be one of {STAGES}, not {self.stage!r}")


@dataclass(frozen=True)
class DatasetSpec:
    """Configuration for processing a dataset through the bronze, silver and gold layers.

    Attributes:
        name: the dataset's directory name in every layer.
        fields: the string fields of a record, which are also the keys a source must provide.
        text_fields: the fields normalized in silver.
        partition_keys: the silver partition columns, coarsest first. Gold is grouped by the first.
        category: the field whose distinct values are counted in gold.
        gold_table: the name of the gold table in the catalog.
        repairs: replacement rules applied in silver, in order.
        fold_accents: whether normalization also strips accents from precomposed Latin characters.
    """

    name: str
    fields: tuple[str, ...]
    text_fields: tuple[str, ...]
    partition_keys: tuple[str, ...]
    category: str
    gold_table: str
    repairs: tuple[RepairRule, ...] = ()
    fold_accents: bool = False

    def __post_init__(self) -> None:
        referenced_fields = {
            *self.text_fields,
            *self.partition_keys,
            self.category,
            *(r.column for r in self.repairs),
        }
        if unknown_fields := referenced_fields - set(self.fields):
            raise ValueError(
                f"{self.name} has no field named {', '.join(sorted(unknown_fields))}"
            )

    @property
    def bronze_schema(self) -> StructType:
        return StructType([StructField(field, StringType()) for field in self.fields])

    @property
    def silver_schema(self) -> StructType:
        return self.bronze_schema.add("transformed_at", TimestampType())


# Fields of a brewery record, in the order the API returns them.
RECORD_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
)
TEXT_FIELDS = ("name", "city", "state", "country")
PLACE_COLUMNS = ("country", "state", "city")

# Known encoding errors (mojibake) in the source data and their replacements in silver.
DEFAULT_REPAIR_RULES = (
    RepairRule("state", "k�rnten", "karnten"),
    RepairRule("state", "nieder�sterreich", "niederosterreich"),
    RepairRule("city", "klagenfurt-am-w�rthersee", "klagenfurt-am-worthersee"),
    RepairRule("name", "â", "-"),
)

BREWERIES = DatasetSpec(
    name="breweries",
    fields=RECORD_FIELDS,
    text_fields=TEXT_FIELDS,
    partition_keys=PLACE_COLUMNS,
    category="brewery_type",
    gold_table="breweries_by_country",
    repairs=DEFAULT_REPAIR_RULES,
)

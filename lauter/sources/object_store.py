"""Lakes on S3-compatible object stores. Requires Hadoop's S3A connector (`hadoop-aws`) on the cluster."""

from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from lauter.sources.lake import Lake
from lauter.spec import BREWERIES, DatasetSpec


@dataclass(frozen=True)
class ObjectStore:
    """Connection settings for a bucket.

    If no keys are given, S3A uses its default credential chain, such as `AWS_ACCESS_KEY_ID` or the instance role.
    TLS is used unless the endpoint starts with `http://`.
    """

    bucket: str
    endpoint: str
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    path_style: bool = True

    def __post_init__(self) -> None:
        if (self.access_key is None) != (self.secret_key is None):
            raise ValueError("give both access_key and secret_key, or neither")

    def settings(self) -> dict[str, str]:
        """Return per-bucket Hadoop settings, which do not affect other buckets in the session."""
        options = {
            "endpoint": self.endpoint,
            "path.style.access": str(self.path_style).lower(),
            "connection.ssl.enabled": str(
                not self.endpoint.startswith("http://")
            ).lower(),
        }
        if self.access_key is not None:
            options |= {
                "aws.credentials.provider": "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
                "access.key": self.access_key,
                "secret.key": self.secret_key,
            }
        return {
            f"fs.s3a.bucket.{self.bucket}.{name}": value
            for name, value in options.items()
        }

    def open_lake(
        self, spark: SparkSession, prefix: str = "", spec: DatasetSpec = BREWERIES
    ) -> Lake:
        """Configure the session for this bucket and return the lake under `prefix`."""
        for key, value in self.settings().items():
            spark.conf.set(key, value)
        return Lake(spark, f"s3a://{self.bucket}/{prefix.strip('/')}", spec)

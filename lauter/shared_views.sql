WITH
required AS (SELECT $record_fields AS keys),

-- Probes and metadata answers with their verdicts.
probe_verdicts AS (
    SELECT *, coalesce(status < 400, false) AS healthy,
        CASE WHEN healthy AND json_type(try_cast(body AS JSON), '$[0]') = 'OBJECT' THEN
            list_filter(keys, lambda k: NOT list_contains(json_keys(try_cast(body AS JSON), '$[0]'), k))
        END AS lacking
    FROM (SELECT DISTINCT * FROM api_probes), required
),
run_metadata AS (
    SELECT run_id, source_id, started_at, numbers[1] AS total, numbers[2] AS page, numbers[3] AS per_page,
        CASE WHEN meta_status IS NULL OR meta_status >= 400 THEN 'request_failed'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN NOT list_has_all(json_keys(doc), ['total', 'page', 'per_page']) THEN 'missing_key'
            WHEN list_count(numbers) < 3 THEN 'not_integer'
            WHEN numbers[3] < 1 THEN 'bad_page_size'
            ELSE 'ok' END AS outcome
    FROM (
        SELECT *, try_cast(meta_body AS JSON) AS doc,
            list_transform(json_extract_string(doc, ['total', 'page', 'per_page']),
                lambda v: CASE WHEN regexp_full_match(v, ' *[+-]?[0-9]+ *') THEN try_cast(v AS INT) END) AS numbers
        FROM load_runs
    )
),
plans AS (
    SELECT *, ceil(greatest(total, 0) / greatest(per_page, 1))::INT AS total_pages
    FROM run_metadata WHERE outcome = 'ok'
),
planned_pages AS (
    SELECT run_id, total, per_page, unnest(generate_series(1, total_pages))::INT AS page FROM plans
),

-- Page responses and the records in them.
responses AS (
    SELECT *, try_cast(body AS JSON) AS doc,
        coalesce(status < 400 AND json_type(doc) = 'ARRAY'
            AND list_has_all(['OBJECT'], json_type(doc, '$[*]')), false) AS good,
        response_id = max(response_id) OVER (PARTITION BY run_id, page) AS is_last
    FROM (SELECT DISTINCT * FROM api_pages)
),
page_objects AS (
    SELECT * EXCLUDE (keys), list_filter(keys, lambda k: NOT list_contains(json_keys(object), k)) AS lacking
    FROM (
        SELECT response_id, run_id, page, is_last,
            unnest(range(json_array_length(doc)::BIGINT))::INT AS pos, unnest(doc -> '$[*]') AS object
        FROM responses WHERE good
    ), required
),
page_records AS (
    SELECT response_id, run_id, page, pos, is_last,
        unnest(from_json(object, $record_shape))
    FROM page_objects
),
failed_pages AS (
    SELECT run_id, page FROM planned_pages
    EXCEPT SELECT run_id, page FROM responses WHERE is_last AND good
),
complete_runs AS (SELECT * FROM plans ANTI JOIN failed_pages USING (run_id)),
gating_probes AS (
    SELECT * FROM probe_verdicts QUALIFY probe_id = max(probe_id) OVER (PARTITION BY run_id)
),
planned_records AS (SELECT * FROM page_records SEMI JOIN planned_pages USING (run_id, page) WHERE is_last),
loaded_records AS (
    SELECT * EXCLUDE (response_id, run_id, page, pos, is_last) FROM planned_records
    WHERE run_id IN (SELECT arg_max(run_id, (started_at, run_id)) FROM complete_runs GROUP BY source_id)
),

-- Bronze lines.
line_objects AS (
    SELECT line, CASE WHEN json_type(try_cast(line AS JSON)) = 'OBJECT' THEN line::JSON END AS object
    FROM bronze_lines WHERE trim(line, ' ') <> ''
),
line_records AS (
    SELECT unnest(from_json(object, $record_shape)),
        CASE WHEN object IS NULL THEN line END AS corrupt_line
    FROM line_objects
),

-- Records and snapshots.
silver AS (SELECT * $silver_values FROM brewery_records),
silver_by_level AS (
    SELECT 'city' AS level, * FROM silver
    UNION ALL SELECT 'state', * REPLACE (NULL AS city) FROM silver
    UNION ALL SELECT 'country', * REPLACE (NULL AS state, NULL AS city) FROM silver
),
spellings AS (
    SELECT field, value, count(*) AS n_rows
    FROM (UNPIVOT brewery_records ON name, city, state, country INTO NAME field VALUE value)
    GROUP BY ALL
),
non_ascii_values AS (
    SELECT field, $normalize(value) AS value, sum(n_rows)::BIGINT AS n_rows FROM spellings
    WHERE strlen(value) <> length(value)
    GROUP BY 1, 2
),
suggested_repairs AS (
    SELECT d.field, d.value AS damaged, d.n_rows, count(c.value) AS n_candidates,
        first(c.value ORDER BY c.n_rows DESC, c.value) AS suggestion
    FROM (SELECT * FROM non_ascii_values WHERE contains(value, chr(65533))) d
    LEFT JOIN (SELECT * FROM non_ascii_values WHERE NOT contains(value, chr(65533))) c
        ON c.field = d.field
        AND regexp_replace(c.value, '[^\x00-\x7F]', '?', 'g') = regexp_replace(d.value, '[^\x00-\x7F]', '?', 'g')
        AND regexp_full_match(c.value, replace(regexp_escape(d.value), chr(65533), '[^\x00-\x7F]'))
    GROUP BY 1, 2, 3
),
located AS (
    SELECT *, try_cast(latitude AS DECIMAL(38, 30)) AS lat, try_cast(longitude AS DECIMAL(38, 30)) AS lon
    FROM silver
    WHERE regexp_full_match(latitude, '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(longitude, '-?[0-9]+(\.[0-9]+)?')
        AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
),
calendar AS (
    SELECT snapshot_date, row_number() OVER days AS day_number,
        lag(snapshot_date) OVER days AS previous_date, lead(snapshot_date) OVER days AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM brewery_snapshots)
    WINDOW days AS (ORDER BY snapshot_date)
),
silver_snapshots AS (SELECT * $silver_values FROM brewery_snapshots),
standing_rows AS (
    SELECT * EXCLUDE (row_id, arrived_at) FROM brewery_snapshots WHERE id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY id, snapshot_date)
)

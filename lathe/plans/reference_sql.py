"""Reference SQL (DuckDB dialect) stating what the jobs return.

The test suite registers the input tables as DuckDB views under their own
names, runs these statements, and compares the results with the Spark jobs
over the same tables. Session time zone is UTC.
"""

# Distinct topic records with the envelope checks of the typed topic.
_ENVELOPES = r"""
WITH rec AS (
    SELECT * FROM defect_topic
    QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset) = 1
), t AS (
    SELECT *, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS tv FROM rec
), j AS (
    SELECT *, CASE WHEN tv LIKE '{%}' AND json_valid(tv) THEN tv::JSON END AS v FROM t
), e AS (
    SELECT *,
        v IS NOT NULL
        AND coalesce(json_type(v, '$.after') IN ('OBJECT', 'NULL'), true)
        AND coalesce(json_type(v, '$.before') IN ('OBJECT', 'NULL'), true)
        AND {int_ok_QC_CNT} AND {int_ok_DEFECT_ID} AND {int_ok_DEFECT_QTY} AS accepted,
        v ->> '$.op_type' AS op_type,
        try_strptime(v ->> '$.op_ts', '%Y-%m-%d %H:%M:%S.%f') AS op_ts,
        v ->> '$.after.QC_LOTNO' AS QC_LOTNO,
        v ->> '$.after.SERIAL_NUMBER' AS SERIAL_NUMBER,
        TRY_CAST(trim(v ->> '$.after.QC_CNT') AS INTEGER) AS QC_CNT,
        TRY_CAST(trim(v ->> '$.after.DEFECT_ID') AS INTEGER) AS DEFECT_ID,
        v ->> '$.after.DEFECT_LEVEL' AS DEFECT_LEVEL,
        v ->> '$.after.LOCATION' AS LOCATION,
        TRY_CAST(trim(v ->> '$.after.DEFECT_QTY') AS INTEGER) AS DEFECT_QTY,
        v ->> '$.after.ITEM_TYPE_ID' AS ITEM_TYPE_ID
    FROM j
), typed AS (
    SELECT * FROM e WHERE accepted
), ins AS (
    SELECT * FROM typed WHERE op_type = 'I'
)
"""

_INT_OK = r"""(json_type(v, '$.after.{f}') IS NULL OR json_type(v, '$.after.{f}') = 'NULL'
     OR (json_type(v, '$.after.{f}') IN ('UBIGINT', 'BIGINT')
         AND TRY_CAST(v ->> '$.after.{f}' AS INTEGER) IS NOT NULL)
     OR (json_type(v, '$.after.{f}') = 'VARCHAR'
         AND regexp_full_match(trim(v ->> '$.after.{f}'), '[+-]?[0-9]+')
         AND TRY_CAST(trim(v ->> '$.after.{f}') AS INTEGER) IS NOT NULL))"""

ENVELOPES = _ENVELOPES
for _field in ("QC_CNT", "DEFECT_ID", "DEFECT_QTY"):
    ENVELOPES = ENVELOPES.replace("{int_ok_%s}" % _field, _INT_OK.replace("{f}", _field))

AFTER_COLUMNS = ("QC_LOTNO, SERIAL_NUMBER, QC_CNT, DEFECT_ID, DEFECT_LEVEL, LOCATION, "
                 "DEFECT_QTY, ITEM_TYPE_ID")

# Latest version of every defect code id; among tied versions the greatest
# description wins, as in the Spark lookups.
_LATEST_CODES = """latest_codes AS (
    SELECT * FROM defect_codes
    QUALIFY row_number() OVER (PARTITION BY defect_id
                               ORDER BY update_time DESC, defect_desc DESC NULLS LAST) = 1
)"""

DISTINCT_TOPIC_RECORDS_SQL = """
SELECT * FROM defect_topic
QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset) = 1
"""

TYPED_ENVELOPES_SQL = ENVELOPES + f"""
SELECT kafka_partition, kafka_offset, op_type, {AFTER_COLUMNS} FROM typed
"""

INSERT_RECORDS_SQL = ENVELOPES + f"""
SELECT kafka_partition, kafka_offset, {AFTER_COLUMNS} FROM ins
"""

REJECTED_RECORDS_SQL = ENVELOPES + """
SELECT kafka_partition, kafka_offset, value AS raw FROM e WHERE NOT accepted
"""

DEFECT_ID_ONE_SQL = ENVELOPES + f"""
SELECT kafka_partition, kafka_offset, op_type, {AFTER_COLUMNS} FROM typed WHERE DEFECT_ID = 1
"""

RELAYED_RECORDS_SQL = """
SELECT value AS key, value FROM defect_topic
WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset) = 1
"""

ROUTED_RECORDS_SQL = ENVELOPES + """
SELECT CASE WHEN accepted THEN 'clean' ELSE 'dead_letter' END AS target, value AS key, value
FROM e
"""

LATEST_DEFECT_CODES_SQL = """
SELECT * FROM defect_codes
QUALIFY row_number() OVER (
    PARTITION BY defect_id
    ORDER BY update_time DESC, defect_code DESC NULLS LAST, defect_level DESC NULLS LAST,
             defect_desc DESC NULLS LAST, defect_desc2 DESC NULLS LAST,
             update_userid DESC NULLS LAST, enabled DESC NULLS LAST, defect_type DESC NULLS LAST,
             code_level DESC NULLS LAST, parent_defect_id DESC NULLS LAST,
             defect_type_id DESC NULLS LAST) = 1
"""

DEFECT_ID_SCAN_SQL = "SELECT defect_id FROM defect_codes"

ENRICHED_INSERTS_SQL = ENVELOPES + """, latest_codes AS (
    SELECT * FROM defect_codes
    QUALIFY row_number() OVER (
        PARTITION BY defect_id
        ORDER BY update_time DESC, defect_code DESC NULLS LAST, defect_level DESC NULLS LAST,
                 defect_desc DESC NULLS LAST) = 1
)
SELECT kafka_partition, kafka_offset, QC_LOTNO, SERIAL_NUMBER, ins.DEFECT_ID, DEFECT_QTY,
       c.defect_code, c.defect_level, c.defect_desc
FROM ins LEFT JOIN latest_codes c ON ins.DEFECT_ID = c.defect_id
"""

DAILY_DEFECTS_BY_LEVEL_SQL = ENVELOPES + """, latest_codes AS (
    SELECT * FROM defect_codes
    QUALIFY row_number() OVER (PARTITION BY defect_id
                               ORDER BY update_time DESC, defect_level DESC NULLS LAST) = 1
)
SELECT time_bucket(INTERVAL 1 DAY, op_ts, TIMESTAMP '1970-01-01 02:00:00') AS window_start,
       c.defect_level,
       count(*) AS n_records,
       CAST(sum(DEFECT_QTY) AS BIGINT) AS sum_qty,
       count(DISTINCT SERIAL_NUMBER) AS n_serials
FROM ins LEFT JOIN latest_codes c ON ins.DEFECT_ID = c.defect_id
WHERE op_ts IS NOT NULL
GROUP BY ALL
"""

LOT_HOURLY_DEFECTS_SQL = ENVELOPES + """
SELECT time_bucket(INTERVAL 1 HOUR, op_ts) AS window_start, QC_LOTNO,
       count(*) AS n_records,
       CAST(sum(DEFECT_QTY) AS BIGINT) AS sum_qty,
       count(DISTINCT SERIAL_NUMBER) AS n_serials
FROM ins
WHERE op_ts IS NOT NULL AND QC_LOTNO IS NOT NULL
GROUP BY ALL
"""

LATE_INSERTS_SQL = ENVELOPES + """, timed AS (
    SELECT kafka_partition, kafka_offset, op_ts, kafka_ts::TIMESTAMP AS kafka_ts FROM ins
    WHERE op_ts IS NOT NULL
), seen AS (
    SELECT *, max(op_ts) OVER (ORDER BY kafka_ts RANGE BETWEEN UNBOUNDED PRECEDING
                                                   AND INTERVAL 1 MICROSECOND PRECEDING)
              - INTERVAL 10 SECOND AS watermark
    FROM timed
)
SELECT kafka_partition, kafka_offset, op_ts, kafka_ts, watermark FROM seen
WHERE op_ts < watermark
"""

DISTINCT_MESSAGES_SQL = """
SELECT * FROM account_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1
"""

NON_NULL_MESSAGES_SQL = "SELECT * FROM account_lines WHERE value IS NOT NULL"

_FACTS = "fact_id, number, code, detail, batch_key, arrival_ts"

LEFT_LOOKUP_SQL = f"""
WITH {_LATEST_CODES}
SELECT fact_id, number, code,
       CASE WHEN c.defect_id IS NOT NULL THEN c.defect_desc ELSE f.detail END AS detail,
       batch_key, arrival_ts
FROM lookup_facts f LEFT JOIN latest_codes c ON f.number = c.defect_id
"""

COMPOSITE_LOOKUP_SQL = f"""
WITH pairs AS (
    SELECT * FROM defect_codes
    QUALIFY row_number() OVER (PARTITION BY defect_id, defect_code
                               ORDER BY update_time DESC, defect_desc DESC NULLS LAST) = 1
)
SELECT fact_id, number, code,
       CASE WHEN p.defect_id IS NOT NULL THEN p.defect_desc ELSE f.detail END AS detail,
       batch_key, arrival_ts
FROM lookup_facts f LEFT JOIN pairs p ON f.number = p.defect_id AND f.code = p.defect_code
"""

ANY_KEY_LOOKUP_SQL = f"""
WITH facts AS (SELECT row_number() OVER () AS rid, * FROM lookup_facts),
matches AS (
    SELECT f.rid, c.defect_desc, c.update_time
    FROM facts f JOIN defect_codes c ON f.number = c.defect_id OR f.code = c.defect_code
),
best AS (
    SELECT * FROM matches
    QUALIFY row_number() OVER (PARTITION BY rid
                               ORDER BY update_time DESC, defect_desc DESC NULLS LAST) = 1
)
SELECT fact_id, number, code,
       CASE WHEN b.rid IS NOT NULL THEN b.defect_desc ELSE f.detail END AS detail,
       batch_key, arrival_ts
FROM facts f LEFT JOIN best b ON f.rid = b.rid
"""

DISTINCT_NUMBERS_SQL = "SELECT DISTINCT number FROM lookup_facts WHERE number IS NOT NULL"

DISTINCT_NUMBER_CODES_SQL = """
SELECT DISTINCT number, code FROM lookup_facts WHERE number IS NOT NULL AND code IS NOT NULL
"""

WINDOWED_LOOKUP_SQL = f"""
WITH {_LATEST_CODES}
SELECT time_bucket(INTERVAL 10 SECOND, arrival_ts) AS window_start, fact_id, number, code,
       CASE WHEN c.defect_id IS NOT NULL THEN c.defect_desc ELSE f.detail END AS detail,
       batch_key, arrival_ts
FROM lookup_facts f LEFT JOIN latest_codes c ON f.number = c.defect_id
"""

_LAST_PRICES = """last_price AS (
    SELECT number, price FROM product_prices
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY seq DESC) = 1
)"""

COGROUP_LISTS_SQL = f"""
WITH {_LAST_PRICES},
keys AS (SELECT number FROM product_names UNION SELECT number FROM product_prices),
pairs AS (
    SELECT n.number, n.seq, n.name,
           CASE WHEN EXISTS (SELECT 1 FROM product_prices p WHERE p.number = n.number)
                THEN lp.price ELSE 0 END AS price
    FROM product_names n LEFT JOIN last_price lp ON n.number = lp.number
)
SELECT k.number,
       coalesce((SELECT list(struct_pack(name := p.name, price := p.price) ORDER BY p.seq)
                 FROM pairs p WHERE p.number = k.number), []) AS items
FROM keys k
"""

COGROUP_PAIRS_SQL = f"""
WITH {_LAST_PRICES}
SELECT n.number, n.seq, n.name,
       CASE WHEN EXISTS (SELECT 1 FROM product_prices p WHERE p.number = n.number)
            THEN lp.price ELSE 0 END AS price
FROM product_names n LEFT JOIN last_price lp ON n.number = lp.number
"""

# Tumbling 5 s windows starting 2 s past every multiple of 5 s.
_W5 = "time_bucket(INTERVAL 5 SECOND, ts, TIMESTAMP '1970-01-01 00:00:02')"

WINDOW_LABELS_SQL = f"""
SELECT {_W5} AS window_start, {_W5} + INTERVAL 5 SECOND AS window_end, station_key,
       count(*) AS n_rows,
       list(coalesce(tag, 'null') || '-' || strftime(ts, '%Y-%m-%d %H:%M:%S')
            ORDER BY ts, coalesce(tag, 'null') || '-' || strftime(ts, '%Y-%m-%d %H:%M:%S'))
           AS labels
FROM station_ticks WHERE ts IS NOT NULL
GROUP BY ALL
"""

RUNNING_WINDOW_COUNTS_SQL = f"""
WITH w AS (
    SELECT {_W5} AS window_start, station_key, count(*) AS n_rows
    FROM station_ticks WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT window_start, station_key, n_rows,
       sum(n_rows) OVER (PARTITION BY station_key ORDER BY window_start) AS running_count
FROM w
"""

RELEASED_WINDOWS_SQL = f"""
SELECT {_W5} AS window_start, {_W5} + INTERVAL 5 SECOND AS window_end,
       tag, station_key, source_id, ts, arrival_ts
FROM station_ticks WHERE ts IS NOT NULL
"""

SLIDING_WINDOW_COUNTS_SQL = """
WITH starts AS (
    SELECT station_key, arrival_ts,
           unnest(generate_series(0, 2)) AS k,
           time_bucket(INTERVAL 2 SECOND, arrival_ts) AS last_start
    FROM station_ticks
), w AS (
    SELECT station_key, last_start - k * INTERVAL 2 SECOND AS window_start, arrival_ts
    FROM starts
)
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, station_key,
       count(*) AS n_rows
FROM w WHERE arrival_ts < window_start + INTERVAL 5 SECOND
GROUP BY ALL
"""

ARRIVAL_WINDOW_SIZES_SQL = """
SELECT time_bucket(INTERVAL 10 SECOND, arrival_ts) AS window_start,
       time_bucket(INTERVAL 10 SECOND, arrival_ts) + INTERVAL 10 SECOND AS window_end,
       count(*) AS n_rows, count(DISTINCT station_key) AS n_stations
FROM station_ticks GROUP BY ALL
"""

_LATE_MARKED = f"""
WITH timed AS (
    SELECT tag, station_key, ts, arrival_ts FROM station_ticks WHERE ts IS NOT NULL
), seen AS (
    SELECT *, {_W5} + INTERVAL 5 SECOND AS window_end, {_W5} AS window_start,
           max(ts) OVER (ORDER BY arrival_ts RANGE BETWEEN UNBOUNDED PRECEDING
                                                AND INTERVAL 1 MICROSECOND PRECEDING)
           - INTERVAL 10 SECOND AS watermark
    FROM timed
), marked AS (
    SELECT *, coalesce(window_end - INTERVAL 1 MICROSECOND <= watermark, false) AS is_late
    FROM seen
)
"""

LATE_READINGS_SQL = _LATE_MARKED + """
SELECT tag, station_key, ts, arrival_ts, window_end, watermark FROM marked WHERE is_late
"""

ON_TIME_WINDOW_COUNTS_SQL = _LATE_MARKED + """
SELECT window_start, station_key, count(*) AS n_rows FROM marked WHERE NOT is_late GROUP BY ALL
"""

INTERVAL_PAIRS_SQL = """
SELECT l.station_key, l.tag AS left_tag, l.ts AS left_ts, r.tag AS right_tag, r.ts AS right_ts
FROM station_ticks l JOIN station_ticks r
  ON l.station_key = r.station_key
 AND r.ts BETWEEN l.ts - INTERVAL 10 SECOND AND l.ts
WHERE l.source_id = 2 AND r.source_id = 1
"""

WINDOWED_INTERVAL_PAIRS_SQL = """
WITH r AS (
    SELECT station_key, tag, ts,
           time_bucket(INTERVAL 10 SECOND, ts) + INTERVAL 10 SECOND - INTERVAL 1 MICROSECOND
               AS right_window_ts
    FROM station_ticks WHERE source_id = 1 AND ts IS NOT NULL
)
SELECT l.station_key, l.tag AS left_tag, l.ts AS left_ts, r.tag AS right_tag, r.ts AS right_ts,
       r.right_window_ts
FROM station_ticks l JOIN r
  ON l.station_key = r.station_key
 AND r.right_window_ts BETWEEN l.ts - INTERVAL 10 SECOND AND l.ts
WHERE l.source_id = 2
"""

CONFIG_AS_OF_SQL = """
WITH ticks AS (SELECT row_number() OVER () AS rid, * FROM station_ticks),
best AS (
    SELECT t.rid, max(c.version) AS version
    FROM ticks t JOIN station_config c
      ON c.station_key = t.station_key AND c.update_ts < t.arrival_ts
    GROUP BY t.rid
), versions AS (
    SELECT station_key, version, max(config) AS config FROM station_config GROUP BY ALL
)
SELECT t.station_key, t.tag, t.ts, t.arrival_ts, v.config
FROM ticks t LEFT JOIN best b ON t.rid = b.rid
LEFT JOIN versions v ON v.station_key = t.station_key AND v.version = b.version
"""

CURRENT_CONFIG_SQL = """
SELECT station_key, config, version FROM station_config
QUALIFY row_number() OVER (PARTITION BY station_key ORDER BY version DESC, update_ts DESC) = 1
"""

TWO_FIELD_VIEW_SQL = "SELECT tag AS f0, station_key AS f1 FROM station_ticks"

TOPIC_QUALITY_HOURLY_SQL = ENVELOPES + """, timed AS (
    SELECT kafka_partition, kafka_offset, op_ts, kafka_ts::TIMESTAMP AS kafka_ts FROM ins
    WHERE op_ts IS NOT NULL
), late AS (
    SELECT kafka_partition, kafka_offset,
           op_ts < max(op_ts) OVER (ORDER BY kafka_ts RANGE BETWEEN UNBOUNDED PRECEDING
                                                        AND INTERVAL 1 MICROSECOND PRECEDING)
                   - INTERVAL 10 SECOND AS is_late
    FROM timed
)
SELECT time_bucket(INTERVAL 1 HOUR, e.kafka_ts::TIMESTAMP) AS window_start,
       count(*) AS n_records,
       count(*) FILTER (WHERE accepted) AS n_accepted,
       count(*) FILTER (WHERE NOT accepted) AS n_rejected,
       count(*) FILTER (WHERE accepted AND op_type = 'I') AS n_inserts,
       count(*) FILTER (WHERE l.is_late) AS n_late_inserts
FROM e LEFT JOIN late l USING (kafka_partition, kafka_offset)
GROUP BY ALL
"""

WINDOW_LABEL_ROWS_SQL = f"""
WITH l AS (
    SELECT {_W5} AS window_start, station_key, ts,
           coalesce(tag, 'null') || '-' || strftime(ts, '%Y-%m-%d %H:%M:%S') AS label
    FROM station_ticks WHERE ts IS NOT NULL
)
SELECT window_start, station_key,
       row_number() OVER (PARTITION BY station_key, window_start ORDER BY ts, label) AS position,
       label
FROM l
"""

# The last change of every row named by unit and defect, in commit order; a delete is
# named by "before" and leaves no row.
_ROW_CHANGES = ENVELOPES + """, change AS (
    SELECT op_ts, kafka_ts, kafka_partition, kafka_offset, op_type,
           CASE op_type WHEN 'D' THEN v ->> '$.before.SERIAL_NUMBER' ELSE SERIAL_NUMBER END AS serial,
           CASE op_type WHEN 'D' THEN TRY_CAST(trim(v ->> '$.before.DEFECT_ID') AS INTEGER) ELSE DEFECT_ID END AS defect,
           QC_LOTNO, QC_CNT, DEFECT_LEVEL, LOCATION, DEFECT_QTY, ITEM_TYPE_ID
    FROM typed WHERE op_type IN ('I', 'U', 'D')
)"""

CURRENT_DEFECT_ROWS_SQL = _ROW_CHANGES + """, last_change AS (
    SELECT * FROM change WHERE serial IS NOT NULL AND defect IS NOT NULL AND op_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY serial, defect
                               ORDER BY op_ts DESC, kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1
)
SELECT serial AS SERIAL_NUMBER, defect AS DEFECT_ID, QC_LOTNO, QC_CNT, DEFECT_LEVEL, LOCATION, DEFECT_QTY, ITEM_TYPE_ID, op_ts
FROM last_change WHERE op_type <> 'D'
"""

# Per delivery the readings, and those whose window had ended 10 s before the greatest
# event time of all earlier deliveries.
LATE_PER_DELIVERY_SQL = f"""
WITH marks AS (
    SELECT delivery_ts, max(max(ts)) OVER (ORDER BY delivery_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 10 SECOND AS watermark
    FROM station_deliveries GROUP BY delivery_ts
)
SELECT delivery_ts, count(ts) AS n_rows,
       count(*) FILTER (WHERE {_W5} + INTERVAL 5 SECOND <= watermark) AS n_late
FROM station_deliveries JOIN marks USING (delivery_ts) GROUP BY delivery_ts
"""

# Defect codes per item type by inserted quantity, with the share held up to each.
RANKED_DEFECT_CODES_SQL = ENVELOPES + """, sums AS (
    SELECT ITEM_TYPE_ID, DEFECT_ID, sum(DEFECT_QTY)::BIGINT AS sum_qty FROM ins
    WHERE ITEM_TYPE_ID IS NOT NULL AND DEFECT_ID IS NOT NULL AND DEFECT_QTY > 0 GROUP BY ALL
)
SELECT *, row_number() OVER w AS position,
       (sum(sum_qty) OVER w)::DOUBLE / (sum(sum_qty) OVER (PARTITION BY ITEM_TYPE_ID))::DOUBLE AS cumulative_share
FROM sums WINDOW w AS (PARTITION BY ITEM_TYPE_ID ORDER BY sum_qty DESC, DEFECT_ID)
"""

# Every item type in every hour that has any insert, with limits of three square roots.
HOURLY_DEFECT_CHART_SQL = ENVELOPES + """, cell AS (
    SELECT date_trunc('hour', op_ts) AS window_start, ITEM_TYPE_ID, count(*) AS n FROM ins
    WHERE ITEM_TYPE_ID IS NOT NULL AND op_ts IS NOT NULL GROUP BY ALL
), hours AS (
    SELECT DISTINCT window_start FROM cell
), means AS (
    SELECT ITEM_TYPE_ID, sum(n)::DOUBLE / (SELECT count(*) FROM hours) AS center FROM cell GROUP BY ALL
), chart AS (
    SELECT window_start, ITEM_TYPE_ID, coalesce(n, 0) AS n_records, center,
           greatest(center - 3 * sqrt(center), 0) AS lower_limit, center + 3 * sqrt(center) AS upper_limit
    FROM means CROSS JOIN hours LEFT JOIN cell USING (window_start, ITEM_TYPE_ID)
)
SELECT *, n_records < lower_limit OR n_records > upper_limit AS out_of_control FROM chart
"""

# Readings of a station at most 10 s apart, and the version in force at the start.
UNBROKEN_RUNS_SQL = """
WITH steps AS (
    SELECT station_key, ts,
           coalesce(ts > lag(ts) OVER (PARTITION BY station_key ORDER BY ts) + INTERVAL 10 SECOND, true) AS opens
    FROM station_ticks WHERE ts IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY station_key ORDER BY ts) AS run FROM steps
), runs AS (
    SELECT station_key, min(ts) AS run_start, max(ts) AS run_end, count(*) AS n_readings
    FROM numbered GROUP BY station_key, run
)
SELECT r.station_key, run_start, run_end, n_readings, max(version) AS config_version
FROM runs r LEFT JOIN station_config c ON c.station_key = r.station_key AND c.update_ts <= r.run_start
GROUP BY ALL
"""

# Every stored version up to the row's next change; of changes at one time the last counts.
DEFECT_PERIODS_SQL = _ROW_CHANGES + """, counted AS (
    SELECT * FROM change WHERE serial IS NOT NULL AND defect IS NOT NULL AND op_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY serial, defect, op_ts
                               ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1
), periods AS (
    SELECT *, lead(op_ts) OVER (PARTITION BY serial, defect ORDER BY op_ts) AS valid_to FROM counted
)
SELECT serial, defect, op_ts AS valid_from, valid_to, QC_LOTNO, QC_CNT, DEFECT_LEVEL, LOCATION, DEFECT_QTY, ITEM_TYPE_ID
FROM periods WHERE op_type <> 'D'
"""

# Quantities of codes summed up the tree; UNION keeps each pair once, so loops end.
CODE_TREE_TOTALS_SQL = ENVELOPES.replace("WITH rec", "WITH RECURSIVE rec", 1) + """, parents AS (
    SELECT defect_id, parent_defect_id FROM defect_codes
    QUALIFY row_number() OVER (PARTITION BY defect_id
                               ORDER BY update_time DESC NULLS LAST, parent_defect_id NULLS LAST) = 1
), sums AS (
    SELECT DEFECT_ID AS id, sum(DEFECT_QTY)::BIGINT AS qty FROM ins
    WHERE DEFECT_ID IS NOT NULL AND DEFECT_QTY > 0 GROUP BY ALL
), nodes AS (
    SELECT defect_id AS id FROM parents UNION SELECT parent_defect_id FROM parents WHERE parent_defect_id IS NOT NULL
    UNION SELECT id FROM sums
), reach AS (
    SELECT id, id AS above FROM nodes
    UNION SELECT r.id, p.parent_defect_id FROM reach r JOIN parents p ON p.defect_id = r.above
    WHERE p.parent_defect_id IS NOT NULL
), totals AS (
    SELECT above AS id, coalesce(sum(qty), 0) AS total FROM reach LEFT JOIN sums USING (id) GROUP BY above
)
SELECT n.id AS defect_id, p.parent_defect_id, coalesce(s.qty, 0) AS own_qty, t.total AS total_qty
FROM nodes n JOIN totals t USING (id) LEFT JOIN sums s USING (id) LEFT JOIN parents p ON p.defect_id = n.id
"""

# Runs of consecutive offsets: within one, offset minus position is constant.
LANDED_OFFSETS_SQL = """
WITH records AS (
    SELECT kafka_partition, kafka_offset, count(*) AS n, min(kafka_ts) AS low, max(kafka_ts) AS high
    FROM defect_topic GROUP BY ALL
), numbered AS (
    SELECT *, kafka_offset - row_number() OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS run FROM records
)
SELECT kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       sum(n - 1) AS n_copies, min(low) AS first_ts, max(high) AS last_ts
FROM numbered GROUP BY kafka_partition, run
"""

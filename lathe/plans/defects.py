"""Jobs over the QC defect change-data-capture topic and the defect-code dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.operators import cdc
from lathe.operators.latest import latest_by_key
from lathe.operators.lookup import lookup
from lathe.operators.offsets import offset_ranges, range_report
from lathe.operators.partitioning import spread_if_few_splits
from lathe.operators.prefix import prior_max
from lathe.operators.quality import hourly_control_chart, ranked_shares
from lathe.operators.tree import tree_totals
from lathe.operators.watermark import mark_late_events
from lathe.tables import load

TOPIC_COLUMNS = ("kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value")
CODE_COLUMNS = ("defect_id", "defect_code", "defect_level", "defect_desc", "defect_desc2",
                "update_userid", "update_time", "enabled", "defect_type", "code_level",
                "parent_defect_id", "defect_type_id")


def checked_topic(topic: DataFrame) -> DataFrame:
    """The topic with the envelope check attached (see ``lathe.operators.cdc``)."""
    return cdc.check_envelopes(spread_if_few_splits(topic))


def typed_topic(topic: DataFrame, with_time: bool = False) -> DataFrame:
    """Accepted envelopes, one row per distinct record. Copies of a record are
    identical and get the same decision, so they are removed after typing, which
    shuffles typed columns rather than raw text."""
    return cdc.dedup_records(cdc.typed_topic(checked_topic(topic), with_time))


def insert_records(topic: DataFrame, with_time: bool = False,
                   columns: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct insert records, optionally narrowed to ``columns`` (which must
    include the record id) before the de-duplicating shuffle."""
    ins = cdc.inserts(cdc.typed_topic(checked_topic(topic), with_time))
    if columns:
        ins = ins.select(*columns)
    return cdc.dedup_records(ins)


def defect_topic_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed topic with redelivered copies removed, one row per (partition, offset)."""
    return cdc.dedup_records(load(spark, data_dir, "defect_topic"))


def topic_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretches of the topic that have landed without a gap, per partition; what lies
    between two of them is missing and can be fetched again."""
    topic = load(spark, data_dir, "defect_topic").select(*cdc.RECORD_ID, "kafka_ts")
    return range_report(offset_ranges(topic, *cdc.RECORD_ID, "kafka_ts"), "kafka_partition")


def defect_topic_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic as typed CDC envelopes with the ``after`` row flattened."""
    topic = load(spark, data_dir, "defect_topic").select("kafka_partition", "kafka_offset", "value")
    return typed_topic(topic)


def cdc_defect_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert records of the CDC feed, typed."""
    topic = load(spark, data_dir, "defect_topic").select("kafka_partition", "kafka_offset", "value")
    return insert_records(topic).drop("op_type")


def _row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    topic = load(spark, data_dir, "defect_topic").select(*cdc.RECORD_ID, "kafka_ts", "value")
    return cdc.row_changes(cdc.check_envelopes(spread_if_few_splits(topic), with_before=True))


def defect_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every unit's defects with its period of validity, so that a report
    can show the state at any past moment."""
    rest = [name for name in cdc.AFTER_NAMES if name not in cdc.ROW_NAME]
    return cdc.validity_periods(_row_changes(spark, data_dir)).select(*cdc.ROW_NAME, "valid_from", "valid_to", *rest)


def unusable_defect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the history can't use, with its raw text and the reason: changes that name no
    row or have no readable time, and records that are no envelopes."""
    changes = _row_changes(spark, data_dir).where("error is not null")
    unusable = cdc.dedup_records(changes.select(*cdc.RECORD_ID, F.col("value").alias("raw"), "error"))
    return unusable.unionByName(cdc_rejected_records(spark, data_dir))


def defect_table_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unit's current defects: all inserts, updates and deletes of the feed applied
    in the order of their commit times."""
    rest = [name for name in cdc.AFTER_NAMES if name not in cdc.ROW_NAME]
    return cdc.last_changes(_row_changes(spark, data_dir)).where("not deleted").select(*cdc.ROW_NAME, *rest, "op_ts")


def cdc_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter output: every distinct record that is not a readable envelope."""
    topic = load(spark, data_dir, "defect_topic").select("kafka_partition", "kafka_offset", "value")
    return cdc.dedup_records(cdc.rejected(checked_topic(topic)))


def defect_id_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed envelopes whose nested ``after`` row has defect id 1."""
    topic = load(spark, data_dir, "defect_topic").select("kafka_partition", "kafka_offset", "value")
    typed = cdc.typed_topic(checked_topic(topic))
    return cdc.dedup_records(cdc.nested_filter(typed, "DEFECT_ID", 1))


def topic_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records to relay to an output topic: key and value both the record text."""
    topic = load(spark, data_dir, "defect_topic").select("kafka_partition", "kafka_offset", "value")
    distinct = cdc.dedup_records(topic.where(F.col("value").isNotNull()))
    return distinct.select(F.col("value").alias("key"), F.col("value"))


def validated_defect_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct record routed to ``clean`` or ``dead_letter``."""
    topic = load(spark, data_dir, "defect_topic").select("kafka_partition", "kafka_offset", "value")
    checked = checked_topic(topic)
    target = F.when(F.col(f"{cdc.ENVELOPE}.error").isNull(), F.lit("clean")).otherwise(
        F.lit("dead_letter"))
    routed = checked.select("kafka_partition", "kafka_offset", target.alias("target"),
                            F.col("value").alias("key"), F.col("value"))
    return cdc.dedup_records(routed).select("target", "key", "value")


def latest_defect_codes(codes: DataFrame) -> DataFrame:
    """The latest version (greatest ``update_time``) of every defect code id."""
    return latest_by_key(codes, ["defect_id"], ["update_time"], list(CODE_COLUMNS))


def latest_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest row of every defect code id."""
    return latest_defect_codes(load(spark, data_dir, "defect_codes"))


def defect_code_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounded scan of the declared dimension column. From a database use
    ``lathe.sources.jdbc.partitioned_scan``; here the table is read as files and
    only ``defect_id`` is read."""
    return load(spark, data_dir, "defect_codes").select("defect_id")


def _with_code(inserts: DataFrame, codes: DataFrame, assign: dict[str, str]) -> DataFrame:
    base = inserts
    for col in assign:
        base = base.withColumn(col, F.lit(None).cast("string"))
    return lookup(base, codes, on=[("DEFECT_ID", "defect_id")], assign=assign)


def defect_inserts_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted defects with the latest version of their defect code."""
    topic = load(spark, data_dir, "defect_topic").select("kafka_partition", "kafka_offset", "value")
    ins = insert_records(topic, columns=("kafka_partition", "kafka_offset", "QC_LOTNO",
                                         "SERIAL_NUMBER", "DEFECT_ID", "DEFECT_QTY"))
    codes = load(spark, data_dir, "defect_codes")
    return _with_code(ins, codes, {"defect_code": "defect_code", "defect_level": "defect_level",
                                   "defect_desc": "defect_desc"})


def _counted(df: DataFrame, window, group: list) -> DataFrame:
    return (df.groupBy(window.alias("w"), *group)
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.sum("DEFECT_QTY").cast("bigint").alias("sum_qty"),
                 F.countDistinct("SERIAL_NUMBER").alias("n_serials")))


def daily_defects_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted defects per production day (02:00 to 02:00 UTC) and defect level."""
    topic = load(spark, data_dir, "defect_topic").select("kafka_partition", "kafka_offset", "value")
    ins = (insert_records(topic, True, ("kafka_partition", "kafka_offset", "op_ts", "DEFECT_ID",
                                        "DEFECT_QTY", "SERIAL_NUMBER"))
           .where(F.col("op_ts").isNotNull()))
    codes = load(spark, data_dir, "defect_codes")
    leveled = _with_code(ins, codes, {"defect_level": "defect_level"})
    day = F.window("op_ts", "1 day", "1 day", "2 hours")
    out = _counted(leveled, day, [F.col("defect_level")])
    return out.select(F.col("w.start").alias("window_start"), "defect_level", "n_records",
                      "sum_qty", "n_serials")


def lot_hourly_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted defects per QC lot and event-time hour."""
    topic = load(spark, data_dir, "defect_topic").select("kafka_partition", "kafka_offset", "value")
    ins = (insert_records(topic, True, ("kafka_partition", "kafka_offset", "op_ts", "QC_LOTNO",
                                        "DEFECT_QTY", "SERIAL_NUMBER"))
           .where(F.col("op_ts").isNotNull() & F.col("QC_LOTNO").isNotNull()))
    out = _counted(ins, F.window("op_ts", "1 hour"), [F.col("QC_LOTNO")])
    return out.select(F.col("w.start").alias("window_start"), "QC_LOTNO", "n_records",
                      "sum_qty", "n_serials")


def defect_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect codes of every item type ranked by inserted defect quantity, with cumulative
    shares: the first few positions show what causes most defects."""
    topic = load(spark, data_dir, "defect_topic").select(*cdc.RECORD_ID, "value")
    counted = (insert_records(topic, columns=(*cdc.RECORD_ID, "ITEM_TYPE_ID", "DEFECT_ID", "DEFECT_QTY"))
               .where("ITEM_TYPE_ID is not null and DEFECT_ID is not null and DEFECT_QTY > 0"))
    return ranked_shares(counted, "ITEM_TYPE_ID", "DEFECT_ID", "DEFECT_QTY", "sum_qty")


def defect_tree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted defect quantity per code, and with all codes below it in the tree of codes."""
    topic = load(spark, data_dir, "defect_topic").select(*cdc.RECORD_ID, "value")
    counted = (insert_records(topic, columns=(*cdc.RECORD_ID, "DEFECT_ID", "DEFECT_QTY"))
               .where("DEFECT_ID is not null and DEFECT_QTY > 0"))
    # The newest row names the parent; of equally new ones, the smallest parent (as the
    # greatest negative number) wins over greater and missing ones.
    newest = F.max(F.struct("update_time", (-F.col("parent_defect_id").cast("bigint")).alias("minus")))
    parents = (load(spark, data_dir, "defect_codes").groupBy("defect_id").agg(newest.alias("newest"))
               .select("defect_id", (-F.col("newest.minus")).cast("int").alias("parent_defect_id")))
    return tree_totals(parents, counted.withColumnRenamed("DEFECT_ID", "defect_id"), "defect_id",
                       "parent_defect_id", "DEFECT_QTY", "own_qty", "total_qty")


def defect_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted defect records per item type and hour on a control chart, late ones
    included, with the hours that are out of control."""
    topic = load(spark, data_dir, "defect_topic").select(*cdc.RECORD_ID, "value")
    counted = (insert_records(topic, True, (*cdc.RECORD_ID, "ITEM_TYPE_ID", "op_ts"))
               .where("ITEM_TYPE_ID is not null and op_ts is not null"))
    return hourly_control_chart(counted, "ITEM_TYPE_ID", "op_ts")


def late_cdc_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts whose event time is behind a 10-second watermark when they reach
    the topic (replayed in ``kafka_ts`` order)."""
    topic = load(spark, data_dir, "defect_topic").select("kafka_partition", "kafka_offset",
                                                          "kafka_ts", "value")
    ins = (insert_records(topic, True, ("kafka_partition", "kafka_offset", "op_ts", "kafka_ts"))
           .where(F.col("op_ts").isNotNull()))
    marked = mark_late_events(ins, "kafka_ts", "op_ts", 10)
    return marked.where(F.col("is_late")).select("kafka_partition", "kafka_offset", "op_ts",
                                                 "kafka_ts", "watermark")


def topic_quality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed health per hour of broker time: distinct records, accepted and
    rejected envelopes, inserts, and inserts behind a 10-second watermark."""
    topic = load(spark, data_dir, "defect_topic").select("kafka_partition", "kafka_offset",
                                                          "kafka_ts", "value")
    checked = checked_topic(topic)
    accepted = F.col(f"{cdc.ENVELOPE}.error").isNull()
    flagged = cdc.dedup_records(checked.select(
        "kafka_partition", "kafka_offset", "kafka_ts", accepted.alias("accepted"),
        (accepted & (F.col(f"{cdc.ENVELOPE}.op_type") == F.lit("I"))).alias("is_insert"),
        F.col(f"{cdc.ENVELOPE}.event_ts").alias("op_ts")))
    # Records that are no inserts have no insert time: they neither move the watermark nor are late.
    timed = flagged.select("kafka_ts", "accepted", "is_insert",
                           F.when(F.col("is_insert"), F.col("op_ts")).alias("insert_ts"))
    seen = prior_max(timed, "kafka_ts", "insert_ts", out="newest")
    marked = seen.withColumn(
        "is_late", F.col("insert_ts") < F.col("newest") - F.expr("INTERVAL 10 SECONDS"))
    hour = F.window("kafka_ts", "1 hour")
    counted = marked.groupBy(hour.alias("w")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("accepted"), 1)).alias("n_accepted"),
        F.count(F.when(~F.col("accepted"), 1)).alias("n_rejected"),
        F.count(F.when(F.col("is_insert"), 1)).alias("n_inserts"),
        F.count(F.when(F.col("is_late"), 1)).alias("n_late_inserts"))
    return counted.select(F.col("w.start").alias("window_start"), "n_records", "n_accepted",
                          "n_rejected", "n_inserts", "n_late_inserts")

"""Command line: run a named job with per-environment settings.

    python -m lathe list
    python -m lathe run JOB --data-dir DIR --output PATH [--format parquet]
    python -m lathe run GENERATOR --output PATH [--settings FILE]
    python -m lathe index --data-dir DIR --output REJECTS [--settings FILE]
    python -m lathe stream JOB --input DIR|--brokers B --topic T --output PATH --checkpoint DIR

Settings come from arguments only: ``--settings FILE`` reads a properties file
(``key=value`` lines, e.g. one file per environment) and ``--conf key=value``
overrides single keys. Keys starting with ``spark.`` configure the session;
the others (``kafka.brokers``, ``search.hosts``, ``jdbc.url``, ...) are passed
to the job. Credentials belong in these files or in the environment the
cluster provides, never in code.
"""

from __future__ import annotations

import argparse
import os
import sys


def read_properties(path: str) -> dict[str, str]:
    """``key=value`` lines of a properties file; ``#`` and ``!`` start comments."""
    out: dict[str, str] = {}
    with open(path, encoding="utf-8") as fh:
        for line in fh:
            line = line.strip()
            if not line or line.startswith(("#", "!")):
                continue
            key, _, value = line.partition("=")
            out[key.strip()] = value.strip()
    return out


def settings_from(args) -> dict[str, str]:
    """The settings file, then ``--conf`` overrides."""
    settings: dict[str, str] = {}
    if args.settings:
        settings.update(read_properties(args.settings))
    for item in args.conf or []:
        key, _, value = item.partition("=")
        settings[key.strip()] = value.strip()
    return settings


def _session(settings: dict[str, str], master: str | None):
    from lathe.session import build_session

    spark_conf = {k: v for k, v in settings.items() if k.startswith("spark.")}
    return build_session(master, "lathe", spark_conf)


def database_code_scan(spark, settings: dict[str, str]):
    """The defect-code scan read from the plant database, split on the id range
    given by ``jdbc.lower``/``jdbc.upper`` over ``jdbc.partitions`` tasks."""
    from lathe.sources.jdbc import partitioned_scan

    conn = {"url": settings["jdbc.url"]}
    for key in ("user", "password", "driver"):
        if f"jdbc.{key}" in settings:
            conn[key] = settings[f"jdbc.{key}"]
    return partitioned_scan(spark, conn, settings.get("jdbc.table", "DEFECT_CODES"),
                            ["DEFECT_ID"], "DEFECT_ID", int(settings.get("jdbc.lower", "1")),
                            int(settings.get("jdbc.upper", "1500")),
                            int(settings.get("jdbc.partitions", "8")))


STREAM_JOBS = ("cdc_defect_inserts", "account_json_validation", "keyed_window_labels",
               "window_counts_on_time", "global_window_release", "interval_join",
               "broadcast_config_enrich", "topic_relay", "defect_inserts_enriched",
               "window_running_count", "lookup_windowed", "stream_view_sql",
               "count_or_timeout_batches", "validated_defect_relay", "defect_id_filter",
               "windowed_interval_join", "lookup_inner_dedup", "datagen_insert_select",
               "datagen_cost_stream", "defect_table_current", "stream_late_drop_counts",
               "topic_offset_ranges")


def kafka_options(settings) -> dict[str, str]:
    """Client options: every setting ``kafka.option.NAME`` as ``kafka.NAME``."""
    prefix = "kafka.option."
    return {f"kafka.{k.removeprefix(prefix)}": v for k, v in settings.items() if k.startswith(prefix)}


def database_connection(module: str, address: str):
    """A connection through the DB-API driver ``module``."""
    import importlib

    return importlib.import_module(module).connect(address)


def defect_table(settings):
    """The store of the current defect table: ``database.module`` names a DB-API driver,
    ``database.address`` what it connects to, ``database.table`` the table, and
    ``database.mark`` the driver's parameter mark."""
    from functools import partial

    from lathe.operators.cdc import AFTER_NAMES, ROW_NAME
    from lathe.sinks.tables import DatabaseTable

    connect = partial(database_connection, settings["database.module"], settings["database.address"])
    return DatabaseTable(connect, settings["database.table"], ROW_NAME, [*AFTER_NAMES, "op_ts"], settings.get("database.mark", "?"))


def _stream_source(spark, args, settings, job: str):
    from lathe.plans.catalog import GENERATED_STREAMS
    from lathe.sources.kafka import read_topic

    if job in GENERATED_STREAMS and not args.input:
        return GENERATED_STREAMS[job](spark, settings)
    brokers = args.brokers or settings.get("kafka.brokers")
    if brokers and job not in GENERATED_STREAMS:
        return read_topic(spark, brokers, args.topic or settings["kafka.topic"], options=kafka_options(settings))
    schema = spark.read.parquet(args.input).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(args.input)


def run_stream(spark, args, settings):
    """Start the streaming form of ``args.job``."""
    from lathe.streaming import jobs
    from lathe.streaming.processors import ROCKSDB_PROVIDER, count_or_timeout_stream

    trigger = {"availableNow": True} if args.once else None
    src = _stream_source(spark, args, settings, args.job)
    name, out, ck = args.job, args.output, args.checkpoint
    if name == "cdc_defect_inserts":
        return jobs.cdc_inserts_stream(src, out, ck, trigger)
    if name == "account_json_validation":
        return jobs.account_validation_stream(src, out, ck, trigger)
    if name == "keyed_window_labels":
        return jobs.keyed_window_labels_stream(src, out, ck, trigger)
    if name == "window_counts_on_time":
        return jobs.window_counts_stream(src, out, ck, trigger)
    if name == "global_window_release":
        return jobs.global_window_release_stream(src, out, ck, trigger)
    if name == "interval_join":
        return jobs.interval_join_stream(src, out, ck, trigger)
    if name == "broadcast_config_enrich":
        return jobs.config_enrich_stream(spark, src, settings["config.path"], out, ck, trigger)
    if name == "topic_relay":
        return jobs.topic_relay_stream(src, settings["kafka.brokers"], settings["kafka.output_topic"],
                                       ck, trigger, kafka_options(settings))
    if name == "defect_inserts_enriched":
        return jobs.enriched_inserts_stream(spark, src, settings["codes.path"], out, ck, trigger)
    if name == "window_running_count":
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
        return jobs.running_count_job(src, out, ck, trigger)
    if name == "lookup_windowed":
        from lathe.operators.chunked import KeyedQuery, parquet_table_connection

        query = KeyedQuery(parquet_table_connection(settings["codes.path"], "defect_codes"),
                           "defect_codes", "defect_id", ["defect_desc", "update_time"])
        return jobs.lookup_windowed_stream(src, query, out, ck, trigger)
    if name == "stream_view_sql":
        return jobs.view_sql_stream(spark, src, out, ck, trigger)
    if name == "count_or_timeout_batches":
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
        batched = count_or_timeout_stream(src, "batch_key", "arrival_ts", ["fact_id"], 100, 10)
        writer = (batched.writeStream.format("parquet").option("path", out)
                  .option("checkpointLocation", ck))
        return (writer.trigger(**trigger) if trigger else writer).start()
    if name == "validated_defect_relay":
        if settings.get("kafka.brokers"):
            write = jobs.kafka_writer(settings["kafka.brokers"],
                                      {"clean": settings["kafka.clean_topic"],
                                       "dead_letter": settings["kafka.dead_letter_topic"]},
                                      kafka_options(settings))
        else:
            write = jobs.parquet_writer(out)
        return jobs.validated_relay_stream(src, write, ck, trigger)
    if name == "defect_table_current":
        from lathe.streaming.current import defect_table_stream, unusable_changes_stream

        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
        unusable_changes_stream(src, out, ck, trigger)
        return defect_table_stream(src, defect_table(settings), ck, trigger)
    if name == "stream_late_drop_counts":
        from lathe.streaming.late import counted_windows_stream

        return counted_windows_stream(src, out, ck, trigger)
    if name == "topic_offset_ranges":
        from lathe.streaming.offsets import offset_ranges_stream

        return offset_ranges_stream(src, out, ck, trigger)
    if name == "defect_id_filter":
        return jobs.defect_id_filter_stream(src, out, ck, int(settings.get("defect.id", "1")), trigger)
    if name == "windowed_interval_join":
        return jobs.windowed_interval_join_stream(src, out, ck, trigger)
    if name == "lookup_inner_dedup":
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
        return jobs.lookup_inner_dedup_stream(spark, src, settings["codes.path"], out, ck, trigger)
    if name == "datagen_insert_select":
        return jobs.insert_select_stream(src, out, ["id", "name", "eventTime"], ck, trigger)
    if name == "datagen_cost_stream":
        return jobs.cost_stream(src, out, ck, trigger)
    raise SystemExit(f"no streaming form for {name}; choose from {', '.join(STREAM_JOBS)}")


def main(argv: list[str] | None = None) -> int:
    """Parse arguments and run the command."""
    parser = argparse.ArgumentParser(prog="python -m lathe")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    for cmd in ("run", "stream"):
        p = sub.add_parser(cmd)
        p.add_argument("job")
        p.add_argument("--output", required=True)
        p.add_argument("--master")
        p.add_argument("--settings")
        p.add_argument("--conf", action="append")
        if cmd == "run":
            p.add_argument("--data-dir")
            p.add_argument("--format", default="parquet")
        else:
            p.add_argument("--input")
            p.add_argument("--brokers")
            p.add_argument("--topic")
            p.add_argument("--checkpoint", required=True)
            p.add_argument("--once", action="store_true")
    p = sub.add_parser("index", help="load account messages and workbooks into the search index")
    for name in ("--data-dir", "--output"):
        p.add_argument(name, required=True)
    p.add_argument("--master")
    p.add_argument("--settings")
    p.add_argument("--conf", action="append")
    args = parser.parse_args(argv)

    from lathe.plans.catalog import BATCH_JOBS, GENERATED_JOBS

    if args.command == "list":
        print("\n".join(sorted(BATCH_JOBS | GENERATED_JOBS)))
        return 0
    if args.command == "index":
        from lathe.plans.accounts import rebuild_account_index
        from lathe.sinks.search import BulkIndexWriter
        from lathe.tables import load

        settings = settings_from(args)
        spark = _session(settings, args.master)
        writer = BulkIndexWriter(settings["search.hosts"], settings.get("search.index", "accounts"))
        rebuild_account_index(load(spark, args.data_dir, "account_lines"), load(spark, args.data_dir, "account_workbooks"),
                              writer, args.output)
        return 0
    if args.command == "run" and args.job not in GENERATED_JOBS:
        if args.job not in BATCH_JOBS:
            raise SystemExit(f"unknown job {args.job}")
        if not args.data_dir:
            raise SystemExit(f"{args.job} needs --data-dir")
    settings = settings_from(args)
    spark = _session(settings, args.master)
    if args.command == "run":
        if args.job in GENERATED_JOBS:
            df = GENERATED_JOBS[args.job](spark, settings)
        elif args.job == "defect_code_scan" and "jdbc.url" in settings:
            df = database_code_scan(spark, settings)
        else:
            df = BATCH_JOBS[args.job](spark, args.data_dir)
        df.write.mode("errorifexists").format(args.format).save(os.path.abspath(args.output))
        return 0
    query = run_stream(spark, args, settings)
    query.awaitTermination()
    for other in spark.streams.active if args.once else ():
        other.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())

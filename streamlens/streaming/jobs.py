"""Structured Streaming jobs.

Every job takes a streaming DataFrame (from ``streamlens.sources``: a watched
folder, a Kafka topic, or landed copies of either), output locations and a
checkpoint location, starts its queries and returns them. ``trigger`` is
passed to ``DataStreamWriter.trigger`` (for example ``{"availableNow": True}``
to drain what has landed and stop, or ``{"processingTime": "10 seconds"}``).

Recovery: the file sources record the files they took and the message source
its offsets in the checkpoint; stateful operators keep their state there;
file sinks commit each micro-batch exactly once, and ``foreachBatch`` sinks
write each micro-batch to its own folder, skipped when a replay finds it
committed. A job stopped at
any point and started again with the same checkpoint neither loses nor
repeats output.

Running values per key continue from a small keyed table under the checkpoint: each micro-batch runs the batch operator
on its own rows behind one row per key that stands for all earlier ones. A hot key is spread over tasks as in batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.operators import messages as mops
from streamlens.operators.readings import classify_lines
from streamlens.operators.rolling import best_reading
from streamlens.operators.routing import threshold_outputs
from streamlens.operators.scan import Running, running_aggregates
from streamlens.operators.text import labelled_text, tokenize
from streamlens.operators.windows import DAY_MS, averages_of_numbered, blocks_of_numbered, window_start
from streamlens.streaming import tables

DEFAULT_TRIGGER = {"availableNow": True}


def _start(df: DataFrame, path: str | None, checkpoint: str, trigger: dict | None, mode: str = "append",
           fmt: str = "parquet", options: dict[str, str] | None = None, partition_by: Sequence[str] = ()) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).format(fmt).option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(**(trigger or DEFAULT_TRIGGER))
    return w.start(path) if path is not None else w.start()


def _start_batches(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None,
                   mode: str = "append") -> StreamingQuery:
    """Call ``write(rows, batch_id)`` for each micro-batch, whose rows are computed once."""

    def commit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write(batch, batch_id)
        finally:
            batch.unpersist()

    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(commit)
    return w.trigger(**(trigger or DEFAULT_TRIGGER)).start()


LINE = ("file", "line_no")
RECORD = ("topic", "partition", "offset")


def _start_once(rows: DataFrame, keys: Sequence[str], write: Callable[[DataFrame, int], None], checkpoint: str,
                trigger: dict | None) -> StreamingQuery:
    """Call ``write(new rows, batch_id)`` for each micro-batch, with every key once, however late or often it arrives.

    Spark keeps the keys taken so far in the query's state; choose its RocksDB state store where they are many.
    """
    return _start_batches(rows.dropDuplicates(list(keys)), write, checkpoint, trigger)


def _send(df: DataFrame, batch_id: int, path: str | None, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Write a micro-batch to its folder under ``path``, or to a sink without a path, such as a topic."""
    if path is None:
        df.write.format(fmt).options(**(options or {})).save()
    else:
        tables.write_batch_output(df, f"{path.rstrip('/')}/batch_id={batch_id}", fmt=fmt, options=options)


def _start_window_counts(items: DataFrame, keys: Sequence[str], size: str, table: str, checkpoint: str,
                         trigger: dict | None) -> StreamingQuery:
    """Keep a table of counts per key and tumbling window of ``file_mtime``: window_start, window_end, keys..., cnt.

    Spark keeps the counts in the query's state, and each micro-batch writes those that it changed. A window has its
    final count once all its files have arrived, however late that is.
    """
    counts = (
        items.groupBy(F.window(F.col("file_mtime").cast("timestamp"), size).alias("w"), *keys)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "cnt")
    )

    def commit(batch: DataFrame, batch_id: int) -> None:
        tables.commit(batch, batch_id, table, ["window_start", "window_end", *keys])

    return _start_batches(counts, commit, checkpoint, trigger, mode="update")


def _continued(rows: DataFrame, batch_id: int, state: str, key: str, order: Sequence[str],
               values: Mapping[str, tuple[str, Column]]) -> DataFrame:
    """``rows`` with running values that go on where the micro-batch before ended, persisted; the caller unpersists them.

    ``values`` gives for each new column its kind (``count``, ``sum``, ``max`` or ``first``) and what it runs over. The table at
    ``state`` holds one row per key with the values and the first order column of its last row. It stands before the key's new
    rows, so that a sum goes on from the sum so far.
    """
    own = {f"__in_{name}": F.lit(1).cast("long") if kind == "count" else value for name, (kind, value) in values.items()}
    staged = rows.withColumns(own).withColumn("__new", F.lit(True))
    earlier = tables.read_version(rows.sparkSession, state, [key], below=batch_id)
    if earlier is not None:
        touched = earlier.join(rows.select(key).distinct(), key, "left_semi")
        kept = [c for c in order if c in earlier.columns]
        staged = staged.unionByName(
            touched.select(key, *kept, *[F.col(name).alias(f"__in_{name}") for name in values], F.lit(False).alias("__new")),
            allowMissingColumns=True,
        )
    specs = [Running(name, "sum" if kind == "count" else kind, f"__in_{name}") for name, (kind, _) in values.items()]
    out = running_aggregates(staged, [key], order, specs, split_source=rows.select(order[0])).where("__new").select(*rows.columns, *values).persist()
    # Counts and maxima only rise, and a first value never changes; a sum is that of the last row.
    last = {name: F.max_by(name, order[0]) if kind == "sum" else F.max(name) for name, (kind, _) in values.items()}
    carried = [F.max(order[0]).alias(order[0])] if len(order) == 1 else []
    latest = out.groupBy(key).agg(*[value.alias(name) for name, value in last.items()], *carried)
    tables.commit(latest, batch_id, state, [key])
    return out


# ---------------------------------------------------------------- text lines


def running_word_count_stream(lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                              label: str = "") -> StreamingQuery:
    """Every token with its running total, in file_mtime, file, line_no, pos order within a micro-batch.

    Totals of the words so far are kept as a keyed table under the checkpoint, and a micro-batch writes those of its own words.
    Its output rows go to ``output/batch_id=<b>``: file, line_no, pos, word, cnt
    and text, the total as a labelled text line.
    """
    totals = f"{checkpoint.rstrip('/')}/word_totals"

    def commit(batch: DataFrame, batch_id: int) -> None:
        tokens = tokenize(batch, keep=("file", "line_no", "file_mtime")).persist()
        counted = _continued(tokens, batch_id, totals, "word", ["file_mtime", "file", "line_no", "pos"], {"cnt": ("count", None)})
        text = labelled_text(F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("cnt").cast("string"), F.lit(")")), label)
        _send(counted.select("file", "line_no", "pos", "word", "cnt", text.alias("text")), batch_id, output)
        counted.unpersist()
        tokens.unpersist()

    return _start_once(lines, LINE, commit, checkpoint, trigger)


def word_totals_stream(lines: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a table of current word totals (word, cnt); a micro-batch writes the totals of its own words."""
    counts = tokenize(lines.dropDuplicates(list(LINE))).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))

    def commit(batch: DataFrame, batch_id: int) -> None:
        tables.commit(batch, batch_id, table, ["word"])

    return _start_batches(counts, commit, checkpoint, trigger, mode="update")


def windowed_word_count_stream(lines: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                               size: str = "1 hour") -> StreamingQuery:
    """Keep word counts per tumbling window of file arrival time (window_start, window_end, word, cnt)."""
    tokens = tokenize(lines.dropDuplicates(list(LINE)), keep=("file_mtime",))
    return _start_window_counts(tokens, ["word"], size, table, checkpoint, trigger)


def line_print_stream(lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                      label: str = "", fmt: str = "parquet") -> StreamingQuery:
    """Every distinct line unchanged: file, line_no, text (with an optional label in front)."""

    def commit(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("file", "line_no", labelled_text("value", label).alias("text"))
        _send(out.select("text") if fmt == "text" else out, batch_id, output, fmt)

    return _start_once(lines, LINE, commit, checkpoint, trigger)


# ---------------------------------------------------------------- reading lines


def arrival_window_count_stream(lines: DataFrame, table: str, quarantine: str, checkpoint: str,
                                trigger: dict | None = None, size: str = "15 seconds") -> list[StreamingQuery]:
    """Keep valid readings per id and tumbling window of arrival time (window_start, window_end, id, cnt).

    A second query sends invalid lines, with their reason, to ``quarantine``.
    """
    classified = classify_lines(lines)
    valid = classified.where(F.col("reject_reason").isNull()).select(*LINE, "id", "file_mtime").dropDuplicates(list(LINE))
    bad = classified.where(F.col("reject_reason").isNotNull()).select(*LINE, "value", F.col("reject_reason").alias("reason"))
    return [
        _start_window_counts(valid, ["id"], size, table, checkpoint, trigger),
        _start_once(bad, LINE, lambda batch, batch_id: _send(batch, batch_id, quarantine), f"{checkpoint.rstrip('/')}-quarantine", trigger),
    ]


def _quarantined(batch: DataFrame, batch_id: int, quarantine: str) -> DataFrame:
    """The valid rows of classified lines; the others go to ``quarantine`` with their reason."""
    bad = batch.where(F.col("reject_reason").isNotNull())
    _send(bad.select(*LINE, "value", F.col("reject_reason").alias("reason")), batch_id, quarantine)
    return batch.where(F.col("reject_reason").isNull())


def reading_landing_stream(lines: DataFrame, landed: str, quarantine: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Land valid reading lines into a table partitioned by event_date; quarantine the rest.

    Each line lands once, however late its file arrives or is picked up again. One scan feeds both
    outputs, ``landed/batch_id=<b>`` (partitioned by event_date) and
    ``quarantine/batch_id=<b>``; a replayed micro-batch that already
    committed writes nothing. Readers of ``landed`` see the partition columns
    batch_id and event_date, and filters on event_date prune folders.
    """

    def commit(batch: DataFrame, batch_id: int) -> None:
        day_no = window_start("ts_ms", DAY_MS) / F.lit(DAY_MS)
        good = _quarantined(batch, batch_id, quarantine).select(
            *LINE, "id", "ts_ms", "temperature", F.date_from_unix_date(day_no.try_cast("int")).alias("event_date")
        )
        tables.write_batch_output(good, f"{landed.rstrip('/')}/batch_id={batch_id}", ["event_date"])

    return _start_once(classify_lines(lines), LINE, commit, checkpoint, trigger)


def threshold_routing_stream(lines: DataFrame, output: str, quarantine: str, checkpoint: str, trigger: dict | None = None,
                             threshold: float = 50.0) -> StreamingQuery:
    """Route valid readings to the outputs high and low, warning and union; invalid lines go to ``quarantine``.

    Each micro-batch is parsed once and writes ``output/output=<name>/batch_id=<b>`` for every output. After a stop between two of them,
    the replay writes only what is missing.
    """

    def commit(batch: DataFrame, batch_id: int) -> None:
        rows = threshold_outputs(_quarantined(batch, batch_id, quarantine), threshold)
        for name in ("high", "low", "warning", "union"):
            _send(rows.where(F.col("output") == name).drop("output"), batch_id, f"{output.rstrip('/')}/output={name}")

    return _start_once(classify_lines(lines), LINE, commit, checkpoint, trigger)


# ---------------------------------------------------------------- typed readings


# Milliseconds of the years 1 to 9999: event times that Spark can hold as timestamps.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def _timed(readings: DataFrame) -> DataFrame:
    """Readings whose ts_ms is a calendar time, with it as ``event_time``."""
    # Null for other times, as timestamp_millis fails on them wherever Spark evaluates it.
    time = F.when(F.col("ts_ms").between(FIRST_MS, LAST_MS), F.col("ts_ms"))
    return readings.withColumn("event_time", F.timestamp_millis(time)).where(F.col("event_time").isNotNull())


def untimed_readings_stream(readings: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Readings whose ts_ms lies outside the calendar, which the event-time jobs leave out."""
    return _start(readings.where(~F.col("ts_ms").between(FIRST_MS, LAST_MS)), output, checkpoint, trigger)


def event_window_count_stream(readings: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                              size: str = "15 seconds", lateness: str = "1 day",
                              slide: str | None = None) -> StreamingQuery:
    """Readings per id and event-time window, each emitted once when the watermark closes it.

    Windows are tumbling, or sliding every ``slide`` when given. Readings
    later than ``lateness`` behind the largest event time seen are dropped.
    """
    timed = _timed(readings)
    counts = (
        timed.withWatermark("event_time", lateness)
        .groupBy("id", (F.window("event_time", size, slide) if slide else F.window("event_time", size)).alias("w"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select("id", F.unix_millis("w.end").alias("window_end_ms"), "cnt")
    )
    return _start(counts, output, checkpoint, trigger)


def session_window_stream(readings: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                          gap: str = "30 seconds", lateness: str = "1 day") -> StreamingQuery:
    """Event-time sessions per id, each emitted once the watermark passes its end."""
    timed = _timed(readings)
    sessions = (
        timed.withWatermark("event_time", lateness)
        .groupBy("id", F.session_window("event_time", gap).alias("s"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select("id", F.unix_millis("s.start").alias("session_start_ms"),
                F.unix_millis("s.end").alias("session_end_ms"), "cnt")
    )
    return _start(sessions, output, checkpoint, trigger)


def latest_per_key_stream(readings: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a table of each id's last-arrived temperature (id, seq, temperature).

    Each micro-batch is reduced to one row per id (map-side), then merged so
    that the larger seq wins; replaying a batch changes nothing.
    """
    def commit(batch: DataFrame, batch_id: int) -> None:
        latest = batch.where(F.col("temperature").isNotNull()).groupBy("id").agg(
            F.max("seq").alias("seq"), F.max_by("temperature", "seq").alias("temperature")
        )
        tables.commit(latest, batch_id, table, ["id"], "seq")

    return _start_batches(readings, commit, checkpoint, trigger)


def _running_stream(readings: DataFrame, output: str, checkpoint: str, trigger: dict | None,
                    values: Mapping[str, tuple[str, Column]], columns: Sequence[Column | str]) -> StreamingQuery:
    """One row per reading with running values of its id, in seq order. Later micro-batches hold larger seqs."""

    def commit(batch: DataFrame, batch_id: int) -> None:
        out = _continued(batch, batch_id, f"{checkpoint.rstrip('/')}/running", "id", ["seq"], values)
        _send(out.select(*columns), batch_id, output)
        out.unpersist()

    with_value = readings.where(F.col("temperature").isNotNull()).select("seq", "id", "ts_ms", "temperature")
    return _start_batches(with_value, commit, checkpoint, trigger)


def rolling_sum_stream(readings: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """One row per reading with its id's running_count and running_sum."""
    values = {"running_count": ("count", None), "running_sum": ("sum", F.col("temperature"))}
    return _running_stream(readings, output, checkpoint, trigger, values, ["seq", "id", *values])


def rolling_max_stream(readings: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                       keep_first_ts: bool = True) -> StreamingQuery:
    """One row per reading with its id's running maximum (first ts_ms kept, or each reading's own)."""
    values = {"highest": ("max", F.col("temperature"))} | ({"first_ts": ("first", F.col("ts_ms"))} if keep_first_ts else {})
    ts = F.col("first_ts").alias("ts_ms") if keep_first_ts else F.col("ts_ms")
    return _running_stream(readings, output, checkpoint, trigger, values, ["seq", "id", ts, F.col("highest").alias("temperature")])


def rolling_max_by_stream(readings: DataFrame, output: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """One row per reading with its id's best reading so far: max_seq, its ts_ms and temperature."""
    best = [F.col("best.o").alias("max_seq"), F.col("best.c").alias("ts_ms"), F.col("best.v").alias("temperature")]
    return _running_stream(readings, output, checkpoint, trigger, {"best": ("max", best_reading())}, ["seq", "id", *best])


def event_window_reduce_stream(readings: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                               size: str = "10 seconds", lateness: str = "1 day") -> StreamingQuery:
    """Per id and tumbling event-time window: lowest and highest temperature, and the ts_ms of the
    window's first and last reading by seq, each window emitted once when the watermark closes it."""
    timed = _timed(readings.where(F.col("temperature").isNotNull()))
    out = (
        timed.withWatermark("event_time", lateness)
        .groupBy("id", F.window("event_time", size).alias("w"))
        .agg(
            F.min("temperature").alias("min_temperature"),
            F.min_by("ts_ms", "seq").alias("first_ts_ms"),
            F.max("temperature").alias("max_temperature"),
            F.max_by("ts_ms", "seq").alias("last_ts_ms"),
        )
        .select("id", F.unix_millis("w.end").alias("window_end_ms"), "min_temperature", "first_ts_ms",
                "max_temperature", "last_ts_ms")
    )
    return _start(out, output, checkpoint, trigger)


def sliding_count_avg_stream(readings: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                             size: int = 10, slide: int = 3) -> StreamingQuery:
    """On every ``slide``-th reading of an id, the mean of its last ``size`` temperatures.

    The last ``size - 1`` readings of every id are kept for the windows that reach back to them.
    """
    root = checkpoint.rstrip("/")

    def commit(batch: DataFrame, batch_id: int) -> None:
        rows = _continued(batch, batch_id, f"{root}/running", "id", ["seq"], {"__n": ("count", None)})
        slot = F.pmod("__n", F.lit(max(1, size - 1))).alias("slot")
        kept = rows.groupBy("id", slot).agg(F.max("__n").alias("__n"), F.max_by("temperature", "__n").alias("temperature"))
        earlier = tables.read_version(batch.sparkSession, f"{root}/tail", ["id", "slot"], below=batch_id)
        with_tail = rows.select("id", "seq", "temperature", "__n")
        if earlier is not None:
            tail = earlier.join(batch.select("id").distinct(), "id", "left_semi")
            with_tail = with_tail.unionByName(tail.select("id", "temperature", "__n"), allowMissingColumns=True)
        _send(averages_of_numbered(with_tail, size, slide), batch_id, output)
        tables.commit(kept, batch_id, f"{root}/tail", ["id", "slot"])
        rows.unpersist()

    return _start_batches(readings.where(F.col("temperature").isNotNull()).select("seq", "id", "temperature"), commit, checkpoint, trigger)


def count_blocks_stream(readings: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                        size: int = 15) -> StreamingQuery:
    """A row for each block of ``size`` consecutive readings of an id, emitted as it fills."""
    root = checkpoint.rstrip("/")

    def commit(batch: DataFrame, batch_id: int) -> None:
        rows = _continued(batch, batch_id, f"{root}/running", "id", ["seq"], {"__n": ("count", None)})
        blocks = blocks_of_numbered(rows, size)
        # The block that an id had begun goes on; one filled since then is never full again.
        earlier = tables.read_version(batch.sparkSession, f"{root}/begun", ["id"], below=batch_id)
        if earlier is not None:
            begun = earlier.join(batch.select("id").distinct(), "id", "left_semi")
            blocks = blocks.unionByName(begun).groupBy("id", "block_no").agg(
                F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"), F.sum("cnt").alias("cnt")
            )
        blocks = blocks.persist()
        _send(blocks.where(F.col("cnt") == size), batch_id, output)
        last = tables.newest(blocks.where(F.col("cnt") < size), ["id"], F.col("block_no"))
        tables.commit(last, batch_id, f"{root}/begun", ["id"])
        blocks.unpersist()
        rows.unpersist()

    return _start_batches(readings.select("seq", "id"), commit, checkpoint, trigger)


# ---------------------------------------------------------------- message records


def message_print_stream(records: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                         fmt: str = "parquet") -> StreamingQuery:
    """Every record's value as text (topic, partition, offset, text); keys and timestamps are not printed."""

    def commit(batch: DataFrame, batch_id: int) -> None:
        out = mops.decode_utf8_value(batch)
        _send(out.select(F.coalesce("text", F.lit("null")).alias("value")) if fmt == "text" else out, batch_id, output, fmt)

    return _start_once(records, RECORD, commit, checkpoint, trigger)


def reformat_stream(records: DataFrame, sink_path: str | None, quarantine: str, checkpoint: str, trigger: dict | None = None,
                    sink_format: str = "parquet", sink_options: dict[str, str] | None = None) -> StreamingQuery:
    """Render valid reading records as record text and write them as keyless messages.

    With ``sink_format="kafka"`` (and ``kafka.bootstrap.servers`` and ``topic`` in ``sink_options``) the values go to a topic,
    at least once. Invalid records go to ``quarantine`` (topic, partition, offset, text, reason).
    """

    def commit(batch: DataFrame, batch_id: int) -> None:
        bad = mops.classify_messages(batch).where(F.col("outcome") != "valid")
        _send(bad.select("topic", "partition", "offset", "text", F.col("outcome").alias("reason")), batch_id, quarantine)
        out = mops.reformat_messages(batch)
        if sink_format == "kafka":
            out = out.select(F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"))
        _send(out, batch_id, sink_path, sink_format, sink_options)

    return _start_once(records, RECORD, commit, checkpoint, trigger)


def alerts_stream(records: DataFrame, sink_path: str | None, checkpoint: str, trigger: dict | None = None,
                  threshold: float = 50.0, sink_format: str = "parquet",
                  sink_options: dict[str, str] | None = None) -> StreamingQuery:
    """Warning messages '(id,temperature,high temp warning)' for readings above the threshold, at least once."""

    def commit(batch: DataFrame, batch_id: int) -> None:
        out = mops.temperature_alerts(batch, threshold)
        if sink_format == "kafka":
            out = out.select(F.lit(None).cast("binary").alias("key"), F.encode("alert", "UTF-8").alias("value"))
        _send(out, batch_id, sink_path, sink_format, sink_options)

    return _start_once(records, RECORD, commit, checkpoint, trigger)


def message_landing_stream(records: DataFrame, landed: str, quarantine: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Land valid reading records into a typed table and quarantine the rest, once per record, whatever its time.

    Landed: topic, partition, offset, record_time, id, ts_ms, temperature
    (folder batch_id=<b>); quarantine: position, text and outcome. A replayed
    micro-batch that already committed writes nothing, so nothing repeats.
    """

    def commit(batch: DataFrame, batch_id: int) -> None:
        valid = F.col("outcome") == "valid"
        _send(batch.where(valid).select(*RECORD, F.col("timestamp").alias("record_time"), "id", "ts_ms", "temperature"), batch_id, landed)
        _send(batch.where(~valid).select(*RECORD, "text", F.col("outcome").alias("reason")), batch_id, quarantine)

    return _start_once(mops.classify_messages(records), RECORD, commit, checkpoint, trigger)


def keyed_topic_stream(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the current record of every topic and key, which ``current_records`` reads.

    It is the one latest by timestamp, partition and offset. A deletion marker, a record with a null value, stays in the table, so that
    an older record that arrives after it, or again, doesn't bring the key back.
    """
    latest = F.struct("timestamp", "partition", "offset")

    def commit(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("key").isNotNull()).select("topic", "partition", "offset", "timestamp", "key", "value")
        tables.commit(tables.newest(rows, ["topic", "key"], latest), batch_id, table, ["topic", "key"], latest)

    return _start_batches(records, commit, checkpoint, trigger)


def current_records(spark: SparkSession, table: str) -> DataFrame | None:
    """The records that ``keyed_topic_stream`` keeps, without deleted keys: topic, partition, offset, timestamp, key, value."""
    rows = tables.read_version(spark, table, ["topic", "key"])
    return None if rows is None else rows.where(F.col("value").isNotNull())


UPSERT_ORDER = ("timestamp", "topic", "partition", "offset")


def message_upsert_stream(records: DataFrame, table: str, initial: DataFrame, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep each id's latest temperature from reading records in a keyed table (id, temp, last).

    A record counts when its value has an id and a numeric field 2. Within
    and across micro-batches the record latest by (timestamp, topic,
    partition, offset) wins, whatever order micro-batches arrive in; ids
    without records keep their row. ``initial`` (id, temp) is the table
    before the first micro-batch. Replaying a micro-batch changes nothing.
    """
    last_type = "struct<seen:int,timestamp:timestamp,topic:string,partition:int,offset:bigint>"
    # Rows of the initial table rank below every record (seen = 0).
    before_any = F.struct(F.lit(0).alias("seen"), *[F.lit(None).alias(c) for c in UPSERT_ORDER]).cast(last_type)
    start = initial.select("id", "temp", before_any.alias("last"))
    counted = mops.reading_id_temp(records)

    def commit(batch: DataFrame, batch_id: int) -> None:
        order = F.struct(F.lit(1).alias("seen"), *[F.col(c) for c in UPSERT_ORDER])
        reduced = batch.groupBy("id").agg(
            F.max_by("temperature", order).alias("temp"), F.max(order).cast(last_type).alias("last")
        )
        tables.commit(reduced, batch_id, table, ["id"], "last", initial=start)

    return _start_batches(counted, commit, checkpoint, trigger)


def wall_clock_window_count_stream(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                                   size: str = "10 seconds", redelivery: str = "10 seconds") -> StreamingQuery:
    """Valid readings per id and tumbling window of the processing clock, kept current in a keyed table.

    The window time is when the micro-batch runs, so results are not
    repeatable; their counts add up to the number of valid readings. A
    redelivered copy of a position processed within ``redelivery`` of the
    first is counted once (the one watermark of the query is on processing
    time, so it serves both the windows and the copy detection).
    """
    stamped = records.withColumn("processed_at", F.current_timestamp()).withWatermark("processed_at", redelivery)
    distinct = stamped.dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
    valid = mops.classify_messages(distinct).where(F.col("outcome") == "valid")
    counts = (
        valid.groupBy("id", F.window("processed_at", size).alias("w"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt")
    )

    def commit(batch: DataFrame, batch_id: int) -> None:
        tables.commit(batch, batch_id, table, ["id", "window_start"])

    return _start_batches(counts, commit, checkpoint, trigger, mode="update")


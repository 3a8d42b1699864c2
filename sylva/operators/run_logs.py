"""Mining the benchmark runs' raw output lines.

Each run writes one text file; the report lines of interest begin with a
marker.  Every parser filters to its few marked lines first, and only
then removes re-collected copies (rows equal in ``run_file`` and
``line_no``), so the shuffle carries a small fraction of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylva import presets as P
from sylva.functions import digits_to, strip_one_cr

MARK = P.REPORT_MARK
_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def with_text(lines: DataFrame) -> DataFrame:
    """Add ``text``: the line without one trailing carriage return."""
    return lines.withColumn("text", strip_one_cr("line"))


def _once(df: DataFrame) -> DataFrame:
    """Count re-collected copies once: rows equal in (run_file, line_no) are copies."""
    return df.distinct()


def marked(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines starting with ``prefix``, with their ``text``.

    The prefix test runs on the raw line, where Parquet can evaluate it,
    before any per-line expression; stripping a trailing carriage return
    never changes whether a line starts with a marker.
    """
    return with_text(lines.where(F.col("line").startswith(prefix)))


def run_name(run_file: str | Column = "run_file") -> Column:
    """The file-name part of a run file path (after its last '/')."""
    c = F.col(run_file) if isinstance(run_file, str) else run_file
    return F.substring_index(c, "/", -1)


def run_dataset(run_file: str | Column = "run_file") -> Column:
    """Data set of a run: the file name up to its first '-' ('full' or 'small')."""
    return F.substring_index(run_name(run_file), "-", 1)


def run_cores(run_file: str | Column = "run_file") -> Column:
    """Core count of a run: the digits after '-c' in the file name."""
    return digits_to(F.regexp_extract(run_name(run_file), "-c([^-]*)", 1), "int")


def run_log_timings(lines: DataFrame) -> DataFrame:
    """(cores, stage, elapsed_ms) of every bench record, in both record forms.

    ``|bench|<cores>|<stage>|<ms>`` has five fields and ``|bench|<stage>|<ms>``
    four; other field counts are skipped.  Non-digit cores or times are NULL.
    """
    bench = _once(marked(lines, MARK + "bench|").select("run_file", "line_no", "text"))
    parts = F.split("text", r"\|", -1)
    n = F.size(parts)
    return bench.where(n.isin(4, 5)).select(
        "run_file",
        "line_no",
        F.when(n == 5, digits_to(F.get(parts, 2), "int")).alias("cores"),
        F.when(n == 5, F.get(parts, 3)).otherwise(F.get(parts, 2)).alias("stage"),
        digits_to(F.when(n == 5, F.get(parts, 4)).otherwise(F.get(parts, 3)), "bigint").alias(
            "elapsed_ms"
        ),
    )


def scaling_report(timings: DataFrame) -> DataFrame:
    """Mean time, speed-up over one core and efficiency per data set, stage, cores.

    Runs are grouped first; T1 comes from a window over the small grouped
    result.  Speed-up and efficiency are NULL without a 1-core run or when
    the mean time is 0.
    """
    grouped = (
        timings.where(F.col("cores").isNotNull() & F.col("elapsed_ms").isNotNull())
        .withColumn("dataset", run_dataset())
        .groupBy("dataset", "stage", "cores")
        .agg(F.count(F.lit(1)).alias("runs"), F.avg("elapsed_ms").cast("double").alias("avg_ms"))
    )
    t1 = F.max(F.when(F.col("cores") == 1, F.col("avg_ms"))).over(
        Window.partitionBy("dataset", "stage")
    )
    speedup = F.try_divide(t1, F.col("avg_ms"))
    return grouped.select(
        "dataset",
        "stage",
        "cores",
        "runs",
        "avg_ms",
        speedup.alias("speedup"),
        F.try_divide(speedup, F.col("cores")).alias("efficiency"),
    )


def _marker_value(name: str) -> Column:
    """Text after ``|name|`` on the marker line with the greatest line number."""
    prefix = f"{MARK}{name}|"
    hit = F.col("text").startswith(prefix)
    value = F.when(hit, F.substring("text", len(prefix) + 1, 1 << 30))
    return F.max_by(value, F.when(hit, F.col("line_no")))


def run_accuracy_report(lines: DataFrame) -> DataFrame:
    """Per run: data set, cores, printed accuracies and F1, and whether it finished.

    One grouped pass over the marked lines and the lines ending a forest
    search; every run file gets a row, even one without marked lines.
    When a marker repeats, the line with the greatest line number counts;
    copies of a line hold the same value, so they need no removal here.
    """
    end = "|forestSearch end"
    keep = F.col("line").startswith(MARK) | F.col("line").endswith(end) | F.col("line").endswith(end + "\r")
    text = with_text(lines.where(keep))
    report = text.groupBy("run_file").agg(
        _marker_value("accuracy").alias("_acc"),
        _marker_value("evaluate(predictions)").alias("_f1"),
        _marker_value("testAccuracy").alias("_test"),
        F.bool_or(F.col("text").endswith(end)).alias("completed"),
    )
    runs = lines.select("run_file").distinct()
    return runs.join(report, "run_file", "left").select(
        "run_file",
        run_dataset().alias("dataset"),
        run_cores().alias("cores"),
        F.col("_acc").try_cast("double").alias("train_accuracy"),
        F.col("_f1").try_cast("double").alias("train_f1"),
        F.col("_test").try_cast("double").alias("test_accuracy"),
        F.coalesce(F.col("completed"), F.lit(False)).alias("completed"),
    )


def run_tree_sizes(lines: DataFrame) -> DataFrame:
    """Depth and node count of every printed tree summary."""
    pattern = r"of depth ([0-9]+) with ([0-9]+) nodes"
    dumps = _once(
        marked(lines, MARK + "model.toDebugString|")
        .where(F.col("text").rlike(pattern))
        .select("run_file", "line_no", "text")
    )
    return dumps.select(
        "run_file",
        "line_no",
        F.regexp_extract("text", pattern, 1).try_cast("int").alias("depth"),
        F.regexp_extract("text", pattern, 2).try_cast("int").alias("nodes"),
    )


# An importance pair: a decimal or scientific number, a comma, a feature name.
IMPORTANCE_PATTERN = (
    r"\A" + MARK.replace("|", r"\|") + r"\(([-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?),([^,()]+)\)\z"
)
FOREST_START = MARK + "forestSearch start|forestSearch"


def run_feature_importance(lines: DataFrame) -> DataFrame:
    """Printed (importance, feature) rankings as rows, per run and model.

    Lines after the forest search start belong to the forest, the others
    to the tree; rank is the order of the lines within a run and model.
    """
    text = marked(lines, MARK)
    pairs = _once(text.where(F.col("text").rlike(IMPORTANCE_PATTERN)).select("run_file", "line_no", "text")).select(
        "run_file",
        "line_no",
        F.regexp_extract("text", IMPORTANCE_PATTERN, 1).try_cast("double").alias("importance"),
        F.regexp_extract("text", IMPORTANCE_PATTERN, 2).alias("feature"),
    )
    starts = (
        text.where(F.col("text") == FOREST_START)
        .groupBy("run_file")
        .agg(F.min("line_no").alias("_forest_from"))
    )
    tagged = pairs.join(starts, "run_file", "left").withColumn(
        "model",
        F.when(F.col("line_no") > F.col("_forest_from"), "forest").otherwise("tree"),
    )
    w = Window.partitionBy("run_file", "model").orderBy("line_no")
    return tagged.select(
        "run_file",
        "model",
        F.row_number().over(w).cast("int").alias("rank"),
        "feature",
        "importance",
    )


def _add_ms(ms: str, ts: str) -> Column:
    return F.expr(f"timestampadd(MILLISECOND, {ms}, {ts})")


def run_forest_elapsed(lines: DataFrame) -> DataFrame:
    """Pair stage begin and end timestamp lines into start, elapsed and end times.

    Begin lines are ``|timestamp|A|S begin`` and end lines
    ``|timestamp|A|B|S end``; the first line by number counts when one
    repeats.  Times are UTC, without a zone.
    """
    text = marked(lines, MARK + "timestamp|")
    parts = F.split("text", r"\|", -1)
    n = F.size(parts)
    last = F.get(parts, n - 1)
    begins = (
        text.where((n == 4) & last.endswith(" begin"))
        .select(
            "run_file",
            "line_no",
            F.get(parts, 2).alias("_a"),
            F.regexp_replace(last, r" begin\z", "").alias("stage"),
        )
        .groupBy("run_file", "stage")
        .agg(F.min_by("_a", "line_no").alias("_a"))
    )
    ends = (
        text.where((n == 5) & last.endswith(" end"))
        .select(
            "run_file",
            "line_no",
            F.get(parts, 3).alias("_b"),
            F.regexp_replace(last, r" end\z", "").alias("stage"),
        )
        .groupBy("run_file", "stage")
        .agg(F.min_by("_b", "line_no").alias("_b"))
    )
    joined = begins.join(ends, ["run_file", "stage"], "left").select(
        "run_file",
        "stage",
        digits_to("_a", "bigint").alias("_a_ms"),
        digits_to("_b", "bigint").alias("elapsed_ms"),
    )
    return joined.select(
        "run_file",
        "stage",
        _add_ms("_a_ms", _EPOCH_NTZ).alias("started_at"),
        "elapsed_ms",
    ).withColumn("ended_at", _add_ms("elapsed_ms", "started_at"))


CONFUSION_MARK = MARK + "confusionMatrix.show()|See below"


def _cells(text: Column) -> Column:
    """Trimmed cells between the bars of a printed table row."""
    parts = F.split(text, r"\|", -1)
    inner = F.slice(parts, 2, F.size(parts) - 1)
    inner = F.when(text.endswith("|"), F.slice(parts, 2, F.size(parts) - 2)).otherwise(inner)
    return F.transform(inner, lambda c: F.trim(c))


# Lines per block when finding runs of consecutive line numbers.
RUN_BLOCK_LINES = 10_000


def run_starts(df: DataFrame, key: str = "run_file", pos: str = "line_no", block: int = RUN_BLOCK_LINES) -> DataFrame:
    """Add ``_run_start``: the first line number of each row's run of consecutive numbers.

    Runs are found within blocks of ``block`` line numbers (a window per
    file and block, so no task holds more than one block of a file), and a
    run that crosses block borders is stitched through a running maximum
    over one summary row per block.
    """
    blk = F.floor(F.col(pos) / block)
    rows = df.withColumn("_blk", blk)
    local = rows.withColumn(
        "_isl", F.col(pos) - F.row_number().over(Window.partitionBy(key, "_blk").orderBy(pos))
    ).withColumn("_local_start", F.min(pos).over(Window.partitionBy(key, "_blk", "_isl")))
    blocks = local.groupBy(key, "_blk").agg(
        F.min(pos).alias("_first"),
        F.max(pos).alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        F.max("_local_start").alias("_last_start"),
    )
    by_block = Window.partitionBy(key).orderBy("_blk")
    single = F.col("_last") - F.col("_first") + 1 == F.col("_n")
    continues = F.coalesce(F.lag("_last").over(by_block) == F.col("_first") - 1, F.lit(False))
    blocks = blocks.withColumn("_continues", continues).withColumn(
        "_reset", ~(single & F.col("_continues"))
    )
    blocks = blocks.withColumn(
        "_true_last",
        F.max(F.when(F.col("_reset"), F.col("_last_start"))).over(
            by_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    ).withColumn(
        "_true_first",
        F.when(F.col("_continues"), F.lag("_true_last").over(by_block)).otherwise(F.col("_first")),
    )
    joined = local.join(blocks.select(key, "_blk", "_first", "_continues", "_true_first"), [key, "_blk"])
    start = F.when(
        (F.col("_local_start") == F.col("_first")) & F.col("_continues"), F.col("_true_first")
    ).otherwise(F.col("_local_start"))
    return joined.withColumn("_run_start", start).drop(
        "_blk", "_isl", "_local_start", "_first", "_continues", "_true_first"
    )


def run_confusion_tables(lines: DataFrame) -> DataFrame:
    """Printed confusion tables back as (true label, predicted label, count) rows.

    A table follows its marker line: a border, a header of predicted labels,
    a border, then data rows up to the first line not starting with '|'.
    Lines starting with '|' form runs of consecutive line numbers; the run
    starting four lines after a marker holds its data rows.
    """
    markers = _once(
        marked(lines, CONFUSION_MARK).where(F.col("text") == CONFUSION_MARK).select("run_file", "line_no")
    ).select("run_file", F.col("line_no").alias("table_line"))
    bars = _once(marked(lines, "|").select("run_file", "line_no", "text"))
    runs = run_starts(bars)
    header = markers.join(
        bars.select(
            "run_file",
            (F.col("line_no") - 2).alias("table_line"),
            _cells(F.col("text")).alias("_header"),
        ),
        ["run_file", "table_line"],
    )
    data = runs.join(
        header.withColumn("_run_start", F.col("table_line") + 4),
        ["run_file", "_run_start"],
    )
    cells = data.select(
        "run_file",
        "table_line",
        "_header",
        _cells(F.col("text")).alias("_row"),
    ).select(
        "run_file",
        "table_line",
        F.get("_row", 0).try_cast("double").alias(P.LABEL),
        "_header",
        F.posexplode(F.slice("_row", 2, 1 << 20)).alias("_pos", "_count"),
    )
    return cells.select(
        "run_file",
        F.col("table_line").cast("int").alias("table_line"),
        P.LABEL,
        F.get("_header", F.col("_pos") + 1).try_cast("double").alias("prediction"),
        F.col("_count").try_cast("bigint").alias("rows"),
    ).where(F.col(P.LABEL).isNotNull() & F.col("prediction").isNotNull())

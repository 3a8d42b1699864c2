"""Tailing benchmark output lines into the timing-record table.

Lines are parsed as they arrive; a re-collected file or a line seen in an
earlier micro-batch is dropped by a streaming de-duplication on
(run_file, line_no), whose state holds only the few bench-record keys.
The file sink's log makes each batch's output exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sylva.operators.run_logs import run_log_timings


def start_run_log_timings(
    lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start parsing a streaming ``report_lines`` feed into the Parquet table ``sink``."""
    records = run_log_timings(lines)
    writer = (
        records.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()

"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sylva.workspace import new_run_dir, write_table

#: The six ASCII blanks that separate words.
BLANKS = " \t\n\x0b\f\r"
#: Texts that Python code holds results for at a time.
SLICE_ROWS = 200
#: UTF-8 bytes with A-Z in lower case, and a blank for every ASCII character that is neither letter nor digit.
FOLDED = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once per row."""
    return F.transform(F.array(value), body)[0]


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters; NULL has none."""
    return (text or "").encode().translate(FOLDED).split()


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back.

    Later steps restart from the written files, whichever executors are lost.
    """
    return write_table(df, new_run_dir(df.sparkSession, name))


def map_texts(
    docs: DataFrame,
    text_col: str,
    describe: Callable[[], Callable[[list[str | None]], list[pa.Array]]],
    added: dict[str, str],
    keep_text: bool = True,
) -> DataFrame:
    """``docs`` with columns computed from whole texts, ``SLICE_ROWS`` texts at a time.

    ``describe()`` is called once per task and gives the function that turns texts
    into the ``added`` columns (name to type).  Columns of those names are
    replaced, and the texts themselves may be left out.
    """
    gone = set(added) | ({text_col} if not keep_text else set())
    carried = [c for c in docs.columns if c not in gone]
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema} | added
    names = [*carried, *added]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_texts = describe()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                found = of_texts(part.column(len(carried)).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[: len(carried)], *found], names)

    source = docs.select(*[f"`{c}`" for c in carried], F.col(text_col).cast("string"))
    source = source.toDF(*[f"c{i}" for i in range(len(carried) + 1)])  # no two alike
    return source.mapInArrow(rows, ", ".join(f"`{c}` {kinds[c]}" for c in names))

"""Combinations of attribute values that go with a flag more often than their parts explain.

Sets of columns grow one column at a time. A frequent combination consists of frequent parts, so
each pass over the rows counts only frequent combinations extended by a frequent value. As a value
set matches at least `least_percent` of all rows, a set of columns has at most
`100 / least_percent` frequent ones, however large the table is. That bounds the counters of a
task, what reaches the driver, and the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERNS_DDL = "pattern string, columns_used int, applications long, denied long, denial_rate double, gain double"


def frequent_values(rows: DataFrame, columns: Sequence[str], flag: str, least: str) -> list[dict[str, tuple[int, int]]]:
    """Rows and flagged rows of each column's frequent values."""
    cells = F.posexplode(F.array(*[F.col(c).cast("string") for c in columns])).alias("place", "value")
    counts = (rows.select(flag, cells).where("value IS NOT NULL").groupBy("place", "value")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(flag).alias("flagged")).where(least))
    found: list[dict[str, tuple[int, int]]] = [{} for _ in columns]
    for r in counts.orderBy("place", "value").collect():
        found[r["place"]][r["value"]] = (r["n"], r["flagged"])
    return found


def count_extensions(coded: DataFrame, widths: list[int], numbers: dict[tuple, np.ndarray], size: int, least: str) -> DataFrame:
    """Frequent extensions of the frequent combinations of `size - 1` columns.

    `coded` holds each column's value as a number (0: not frequent) and the flag last.
    `numbers` gives, per set of columns, the number of a combination by its cell: the number of the
    combination without its last value, times the last column's width, plus that value's number.
    """
    heads = [head for head in numbers if len(head) == size - 1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, np.ndarray] = {}
        for batch in batches:
            *codes, flagged = (column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch.columns)
            for head in heads:
                known = codes[head[0]]
                for upto in range(2, size):
                    known = numbers[head[:upto]][known * widths[head[upto - 1]] + codes[head[upto - 1]]]
                rows = np.flatnonzero(known)
                known, hit = known[rows], flagged[rows]
                for tail in range(head[-1] + 1, len(widths)):
                    cells = 2 * (known * widths[tail] + codes[tail][rows]) + hit
                    length = 2 * (numbers[head].max() + 1) * widths[tail]
                    totals[*head, tail] = totals.get((*head, tail), 0) + np.bincount(cells, minlength=length)
        for columns, total in totals.items():
            plain, hits = total.reshape(-1, 2).T
            cells = np.flatnonzero(plain + hits)
            cells = cells[cells % widths[columns[-1]] > 0]
            yield pa.RecordBatch.from_pydict({
                "places": pa.array([list(columns)] * len(cells), pa.list_(pa.int32())), "cell": pa.array(cells, pa.int64()),
                "n": pa.array((plain + hits)[cells], pa.int64()), "flagged": pa.array(hits[cells], pa.int64())})

    return (coded.mapInArrow(count, "places array<int>, cell long, n long, flagged long").groupBy("places", "cell")
            .agg(F.sum("n").alias("n"), F.sum("flagged").alias("flagged")).where(least).orderBy("places", "cell"))


def flag_patterns(rows: DataFrame, columns: Sequence[str], flag: str, most_columns: int = 3, least_percent: int = 1) -> DataFrame:
    """Each set of up to `most_columns` values that at least `least_percent` % of the rows have, with its share of flagged rows.

    `flag` names a boolean column; null counts as false. `gain` is the share minus the highest share
    among the patterns with one part left out, or minus that of all rows for a single part. A null
    value matches no pattern. An empty table has no patterns. `rows` is read once for the totals and
    once per size of pattern, so pass a stored table.
    """
    spark = rows.sparkSession
    rows = rows.select(*columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag))
    total, flagged = rows.agg(F.count(F.lit(1)), F.count_if(flag)).first()
    least = f"100 * n >= {least_percent} * {total}"
    values = frequent_values(rows, columns, flag, least)
    # Number of each value in its column, from 1; the names of all patterns by columns and number.
    coded = rows.select(*[F.coalesce(F.array_position(F.array(*map(F.lit, found)), F.col(c).cast("string")), F.lit(0)).cast("int").alias(c)
                          if found else F.lit(0).alias(c) for c, found in zip(columns, values)], F.col(flag).cast("int").alias(flag))
    widths = [len(found) + 1 for found in values]
    numbers = {(place,): np.arange(width) for place, width in enumerate(widths) if width > 1}
    names = {(place,): [(), *((f"{columns[place]}={value}",) for value in found)] for place, found in enumerate(values)}
    counts = {(): (total, flagged)}
    counts |= {(f"{columns[place]}={value}",): n for place, found in enumerate(values) for value, n in found.items()}
    for size in range(2, most_columns + 1):
        for r in count_extensions(coded, widths, numbers, size, least).collect():
            places, width = tuple(r["places"]), widths[r["places"][-1]]
            head, tail = places[:-1], places[-1:]
            if places not in numbers:
                numbers[places] = np.zeros(len(names[head]) * width, np.int64)
                names[places] = [()]
            numbers[places][r["cell"]] = len(names[places])
            name = names[head][r["cell"] // width] + names[tail][r["cell"] % width]
            names[places].append(name)
            counts[name] = (r["n"], r["flagged"])
    share = {name: hits / n for name, (n, hits) in counts.items() if n}
    return spark.createDataFrame(
        [(" & ".join(name), len(name), n, hits, share[name],
          share[name] - max(share[name[:i] + name[i + 1:]] for i in range(len(name))))
         for name, (n, hits) in counts.items() if name], PATTERNS_DDL)

"""Test data builders and brute-force reference implementations for the corpus operators."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_arrow_table

# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    "row id key hash size lot slice chunk place repeats cut result found spans score sketch digest"
    " hood hub scope vector ids offsets decoded n_tokens target positions kept component_id count"
).split()

_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text[, source]) rows, adding clashing columns."""
    padded_rows = [(*row, None)[:3] for row in rows]
    return with_clashing_columns(
        spark.createDataFrame(make_arrow_table(padded_rows, _DOCUMENT_SCHEMA))
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Repartition ``df`` and add a sentinel column for each name in ``CLASHING_COLUMNS``."""
    return df.repartition(3).withColumns(
        {name: lit("theirs") for name in CLASHING_COLUMNS}
    )


def load_sample_texts(folder: str) -> dict[int, str]:
    """Load the texts of a sample corpus, keyed by document id."""
    table = pq.read_table(f"{folder}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))


def random_words(seed: object, count: int) -> list[str]:
    """Generate synthetic words deterministically from ``seed``."""
    rng = random.Random(str(seed))
    syllables = "an be co di el fo gu ha in jo ka le mi no or pa ri su te ve".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def shingle_set(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    """Return the set of unhashed word shingles in ``text``."""
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def find_similar_pairs(rows: Iterable[Sequence], width: int) -> list[tuple[int, int]]:
    """Return the id pairs of texts whose shingle sets have a Jaccard similarity of at least 0.8."""
    shingle_sets = [
        (row[0], shingle_set(row[1], width)) for row in rows if row[0] is not None
    ]
    return [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
        if 0 < 4 * max(len(a), len(b)) <= 5 * min(len(a), len(b))
        and 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]


def min_component_ids(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in ``edges`` to the minimum id in its connected component."""
    components: dict[int, set[int]] = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def uses_python_udf(df: DataFrame) -> bool:
    """Return whether the query plan of ``df`` contains a Python UDF."""
    return bool(
        re.search("Python|InArrow|InPandas", df._jdf.queryExecution().toString())
    )

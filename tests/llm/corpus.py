"""Synthetic test corpora with the duplicates and edge cases that operators must handle."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.sources.tables import create_small_dataframe

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """
    row key content node root pivot weight sketch size lot range offset middle target taken
    positions source_size spans start end shard data words score verdict lang_pred token_ids decoded
    n_words n_bytes n_removed kept_text kept_bytes payload digest page name first mark vector block
    n_links component_id kept class_id rank usable
""".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_names = [
        name for name in [*CONFLICTING_COLUMNS, "dotted.name"] if name not in df.columns
    ]
    return df.select("*", *(F.lit("theirs").alias(name) for name in extra_names))


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return create_small_dataframe(spark, rows, schema).repartition(3)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def words(
    rng: random.Random, count: int, syllables: str = "ka lo mi né su ta ri 語"
) -> list[str]:
    parts = syllables.split()
    return ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy with words randomly replaced, deleted or inserted."""
    edited = list(original)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 2))
    return edited


def make_repetitive_documents(seed: int) -> list[tuple[int | None, str | None]]:
    """Generate unique texts, exact and near duplicates, periodic texts and edge cases.

    About a third of the documents share a common passage.
    """
    rng = random.Random(seed)
    passage = words(rng, 70)
    original = words(rng, 160)
    texts = [words(rng, rng.randint(1, 120)) for _ in range(40)]
    texts += [
        words(rng, rng.randint(0, 30)) + passage + words(rng, 9) for _ in range(40)
    ]
    texts += [passage[: rng.randint(40, 70)][rng.randint(0, 15) :] for _ in range(8)]
    texts += [original] * 3 + [
        apply_random_edits(rng, original, edits) for edits in range(1, 13)
    ]
    texts += [words(rng, 7) * 30, ["again"] * 200, ["again"] * 60, ["z" * 900]]
    texts += [words(rng, 9_000) + original[20:110] + words(rng, 3_000)]
    rng.shuffle(texts)
    rows = [(3 * index - 50, " ".join(text)) for index, text in enumerate(texts)]
    duplicate = " ".join(words(rng, 90))
    padded = " \t" + "\n\x0b ".join(passage) + "\r\n"
    rows += [
        (1001, None),
        (1002, ""),
        (1003, " \n "),
        (1004, duplicate),
        (1004, duplicate),
        (1005, padded),
    ]
    return rows + [
        (None, " ".join(original)),
        (None, None),
        (1004, " ".join(words(rng, 60))),
    ]


def min_id_per_component(
    ids: Sequence[int | None], edges: Iterable[Sequence[int]]
) -> list:
    """Return the minimum id (nulls last) in each row's connected component.

    Each edge is a pair of row indices.
    """
    components = [{index} for index in range(len(ids))]
    for src, dst in edges:
        merged = components[src] | components[dst]
        for index in merged:
            components[index] = merged
    return [
        min((ids[i] for i in nodes), key=lambda n: (n is None, n or 0))
        for nodes in components
    ]

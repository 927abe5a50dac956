"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from weekahead.sources.tables import create_small_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za é ño".split()


def get_tokenizer_path(filename: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words of one to four syllables."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate random text made of eight-word sentences."""
    words = generate_words(seed, n_words)
    sentences = (" ".join(words[start : start + 8]) for start in range(0, n_words, 8))
    return " ".join(sentence.capitalize() + "." for sentence in sentences)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return create_small_df(spark, rows, "doc_id long, text string")


def score_texts(spark: SparkSession, model, texts: Iterable[str | None]) -> list[float]:
    """Return the classifier's score for each text."""
    scores_df = create_documents_df(spark, enumerate(texts)).select(model.score("text"))
    return [score for (score,) in scores_df.collect()]


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with those an operator creates."""
    return df.withColumns({name: lit("clash") for name in column_names.split()})


def reference_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest id in its connected component, using naive set merging."""
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}

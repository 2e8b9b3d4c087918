"""Small synthetic corpora for the tests."""

import functools
import random

from tokenizers import Tokenizer

from callfirst.llm.tokens import resolve_vocabulary_path
from callfirst.plans.frames import with_sql_columns, create_local_dataframe

SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    *(
        "text_hash",
        "key",
        "row",
        "rank",
        "tie",
        "hash",
        "entry",
        "kept",
        "score",
        "spans",
        "fingerprint",
    ),
    *(
        "ids",
        "length",
        "start",
        "domain",
        "n_tokens",
        "epoch",
        "origin",
        "term",
        "word",
        "a.b",
    ),
)


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ne", "su", "ta", "ri", "vo", "ze", "pu"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, generate_text(1, 60), "en", "a"),
    (2, None, "en", "a"),
    (3, "", None, "b"),
    (4, " \t\r\n\x0b\x0c", "de", None),
    (5, generate_text(5, 40_000), "en", "a"),
    (6, "Größe  naïve café 漢字 🙂  it's 12,5%\n\n<|endoftext|> end ", "de", "b"),
    (7, generate_text(7, 30), "en", "b"),
    (7, generate_text(7, 30), "en", "b"),
    (8, generate_text(80, 30), "en", "a"),
    (8, generate_text(81, 30), "de", "a"),
    (None, generate_text(9, 30), None, None),
    (None, generate_text(1, 60), "en", "a"),
    (-(2**63), "one", "en", "a"),
    (2**63 - 1, "ONE", "en", "a"),
    (10, "12 345 !?", "en", "a"),
    (11, generate_text(1, 60).replace(" ", "  "), "en", "b"),
]


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    return create_local_dataframe(
        spark, [(*row, "en", "a")[:4] for row in rows], SCHEMA
    )


def with_conflicting_columns(df, names=CONFLICTING_COLUMNS):
    return with_sql_columns(df, **dict.fromkeys(names, "map('clash', 1)"))


def make_edge_case_documents(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@functools.cache
def plain_tokenizer():
    return Tokenizer.from_file(resolve_vocabulary_path())


def plain_ids(text):
    return plain_tokenizer().encode(text or "", add_special_tokens=False).ids


def nulls_last(doc_id):
    return doc_id is None, doc_id or 0


def brute_force_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}

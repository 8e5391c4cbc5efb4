"""Small synthetic corpora for tests."""

import os
import random
from pathlib import Path

from pyspark.sql.functions import lit

from tests.helpers import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "It's 2024: don't PANIC!!  We'll see…",
    "İstanbul ΟΔΟΣ Straße é ́x ﬁ Å",
    "日本語のテキスト 😀👍🏽  no break\u0085line\x1cfile\x00nul",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> </w> word</w>",
    "a" * 5000,
    "long text " * 30_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    id ids _text task tie score kept bucket sketch group component_id n_tokens position cuts rank
    probability label features
""".split()


def make_edge_case_rows():
    """Return the edge-case texts with IDs, plus a duplicate row, a duplicate ID and null IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (4, "another text"),
        (None, "no id"),
        (None, None),
    ]


def make_docs_df(spark, rows):
    """Create a documents DataFrame from texts or (id, text) pairs, adding conflicting columns."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows))


def with_conflicting_columns(df):
    return df.withColumns(
        {c: lit("extra") for c in CONFLICTING_COLUMN_NAMES if c not in df.columns}
    )


def get_tokenizer_path(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


class TextGenerator(random.Random):
    """Generates random words and prose from syllables."""

    def word(
        self, syllables=("ka", "lo", "mi", "ren", "tus", "ba", "do", "fi", "gor", "pel")
    ):
        return "".join(self.choices(syllables, k=self.randint(2, 4)))

    def words(self, num_words, **kwargs):
        return [self.word(**kwargs) for _ in range(num_words)]

    def prose(self, num_words):
        stop_words = ("the", "a", "is", "of", "and", "was")
        return " ".join(
            self.choice(stop_words) if self.random() < 0.35 else self.word()
            for _ in range(num_words)
        )

    def edit(self, text, num_edits):
        words = text.split()
        for index in self.sample(range(len(words)), num_edits):
            words[index] = self.word()
        return " ".join(words)


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using set unions."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}

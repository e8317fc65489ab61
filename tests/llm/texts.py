"""Helpers for building small test corpora and inspecting query plans. All texts are synthetic."""

import random

from tests.helpers import make_df

DOCS_SCHEMA = "doc_id long, text string"
SYLLABLES = {
    "en": "th he in er an wh ing ly ea sh".split(),
    "de": "sch ei ung ß ü keit ch pf tz ge".split(),
    "fr": "é eau oi que è ç ai eux ment ê".split(),
}
COMMON_WORDS = {
    "en": "the of and to a".split(),
    "de": "der die und das zu".split(),
    "fr": "de la le et les".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "😀 é\u00a0x\u2003y \x00 \x1c z",
    "a\n\na\n a\na\n",
    "x" * 3_000,
]


def generate_prose(seed: int, n_words: int, language: str = "en") -> str:
    """Generate text in one language, about a third stop words, with occasional punctuation and paragraph breaks."""
    rng = random.Random(seed)

    def generate_word() -> str:
        is_common = rng.random() < 0.33
        return (
            rng.choice(COMMON_WORDS[language])
            if is_common
            else "".join(rng.choices(SYLLABLES[language], k=4))
        )

    return "".join(
        generate_word() + rng.choice([" "] * 25 + [". ", ", ", ".\n"])
        for _ in range(n_words)
    ).strip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with unique placeholder tokens."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_docs_df(spark, texts):
    return make_df(spark, list(enumerate(texts)), DOCS_SCHEMA)


def with_colliding_columns(df, *column_names):
    """Add dummy columns whose names may collide with an operator's internal or output columns."""
    return df.selectExpr("*", *(f"'decoy' AS `{name}`" for name in column_names))


def get_physical_plan(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df.sparkSession.sql("EXPLAIN SELECT * FROM {rows}", rows=df).first()[0]


def assert_no_python_udfs(df) -> None:
    plan = get_physical_plan(df)
    assert "Physical Plan" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas")
    )

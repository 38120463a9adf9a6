"""Small synthetic corpora for tests."""

import random

from placetag.llm.documents import DOCUMENTS_SCHEMA

VOCABULARY = [
    consonant + vowel + suffix
    for consonant in "bdklmnrst"
    for vowel in "aeiouéü"
    for suffix in ("n", "rt", "lle")
]

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "document key fact_key _lookup_fact_key times block rest rewritten count copies size kept digest content salt "
    "fingerprint place wanted ranges removed removed_lines n_tokens pseudonyms cluster length start bytes row_key a.b"
).split()
EDGE_CASE_SCHEMA = DOCUMENTS_SCHEMA + "".join(
    f", `{name}` string" for name in CONFLICTING_COLUMNS
)


def generate_text(seed, n_words, line_words=12):
    """Generate lines of random words. The output is deterministic for a given seed."""
    words = random.Random(seed).choices(VOCABULARY, k=n_words)
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, n_words, line_words)
    )


def as_documents(texts, lang="en", source="web"):
    return [
        (doc_id, text, lang, source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def make_edge_case_rows():
    """Build rows with nulls in each column, empty and long texts, ties, duplicate IDs and rows, and name collisions."""
    rows = [
        (1, None, "en", "web", None),
        (2, "", "en", "web", 0),
        (3, " \t\n\r\n ", None, "web", 6),
        (4, generate_text(4, 80), None, None, None),
        (None, generate_text(5, 70), "en", "news", 1),
        (None, generate_text(6, 70), "en", None, 1),
        (None, None, None, None, None),
        *[(7, generate_text(7, 90), "de", "news", 2)] * 3,
        (7, generate_text(8, 90), "de", "news", 2),
        (9, generate_text(4, 80).upper(), "en", "Éa", 3),
        (10, generate_text(4, 80), "en", "books", 3),
        (-(2**63), "one", "en", "books", 3),
        (2**63 - 1, "漢字 ok\x00 😀\xa0x \x1c<|endoftext|> #1", "zh", "books", 3),
        (12, generate_text(12, 40_000, line_words=15_000), "en", "web", 4),
        (13, "z" * 3000, "en", "web", 4),
    ]
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]

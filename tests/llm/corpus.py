"""Small synthetic corpora for tests."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names of the intermediate columns that the operators use.
INTERNAL_COLUMN_NAMES = (
    "row id key tie number range first draw data words lines vector member group position "
    "sentences nearest others component blocks wanted"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, words=120, syllables="ka lo mi ren tus va ö é shi dor"):
    """Generate sentences of random pseudo-words, up to three sentences per line."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    tokens = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def make_document(doc_id, text, lang="xx", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def edge_case_documents():
    """Return typical rows plus nulls in every column, blank and long texts, ties and duplicates."""
    return [
        *(
            make_document(100 + n, prose(n), source=("web", "books", "Éa")[n % 3])
            for n in range(32)
        ),
        make_document(1, None),
        make_document(2, ""),
        make_document(3, " \t\n\x0b\x0c\r"),
        make_document(4, "One"),
        make_document(5, "two WORDS"),
        make_document(6, "12 34 ### $$ <|> 56"),
        make_document(7, "no\xa0break and\x85next \x00 😀 中文 İß <|endoftext|> it's"),
        make_document(8, prose("long", 60_000)),
        make_document(9, "ha " * 3000),
        make_document(10, "same line\n\nsame line\n \n \nsame line\r\nother"),
        *[make_document(11, prose("repeated row"))] * 3,
        make_document(12, prose("one id")),
        make_document(12, prose("two texts")),
        make_document(13, prose(0)),
        make_document(-14, prose("no language"), lang=None),
        make_document(2**62, prose("no source"), source=None),
        make_document(None, prose("no id")),
        make_document(None, prose(1)),
        make_document(None, None, None, None),
    ]


def in_order(rows):
    return sorted(map(tuple, rows), key=repr)

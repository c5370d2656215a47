"""Small synthetic corpora and simple reference implementations for testing the operators."""

import random
import re
from itertools import combinations

from gridgauge.llm.storage import vocabulary_path
from gridgauge.llm.tables import BPE_TOKENIZER

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "block",
    "key",
    "row",
    "row_key",
    "node",
    "rank",
    "content",
    "start",
    "group_size",
]


def get_tokenizer_path() -> str:
    return vocabulary_path(BPE_TOKENIZER)


def random_words(
    rng: random.Random, count: int, letters="abcdeéfghiklmnoprstuß"
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(count)]


def random_text(rng: random.Random, n_words: int, **options) -> str:
    separators = rng.choices([" ", ". ", ".\n"], [40, 3, 1], k=n_words)
    return "".join(
        word + sep
        for word, sep in zip(random_words(rng, n_words, **options), separators)
    ).strip()


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls, blanks, very long texts and words, duplicate IDs and duplicate rows."""
    rng = random.Random(0)
    duplicate_text = random_text(rng, 70)
    long_text = random_text(rng, 30_000)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, long_text),
        (9005, long_text + " and a little more"),
        (9006, "ab" * 20_000),
        (9007, "日本語のテキスト。 Ünḯ ΣΟΦΟΣ İ 🙂\x1c\x00 <|endoftext|>it's 12"),
        (9008, duplicate_text),
        (9008, duplicate_text),
        (9009, random_text(rng, 60)),
        (9009, random_text(rng, 60)),
        (None, duplicate_text),
        (None, random_text(rng, 60)),
        (None, None),
        (-5, "word"),
    ]


def make_documents_df(
    spark, rows: list[tuple], conflicting_columns: list[str] = CONFLICTING_COLUMNS
):
    """Build a multi-partition DataFrame of (doc_id, text) rows, with `conflicting_columns` set to 'extra'."""
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in conflicting_columns)
    )


def sorted_rows(rows) -> list[tuple]:
    """Sort rows into a canonical order for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text: str | None) -> set[tuple]:
    words = split_words((text or "").lower())
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}


def find_similar_pairs(texts: list[str | None]) -> list[tuple[int, int]]:
    """Return the index pairs of texts whose shingles have a Jaccard similarity of at least 0.8."""
    shingle_sets = enumerate(map(shingles_of, texts))
    pairs = combinations(shingle_sets, 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]


def find_connected_components(n_nodes: int, edges) -> list[set[int]]:
    """Return the connected component of each node."""
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def edit_distance(source, target) -> int:
    while len(source) and len(target) and source[:500] == target[:500]:
        source, target = source[500:], target[500:]
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]

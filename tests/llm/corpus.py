"""Small synthetic corpora and brute-force reference implementations of the corpus operators."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import xxhash

from tests.support import create_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"
VOCABULARY = [
    "the",
    "The",
    "of",
    "wheel",
    "tread",
    "über",
    "Über",
    "été",
    "路",
    "🛞",
    "a\u00a0b",
    "x\0y",
    "rim,",
    "grip.",
]
WHITESPACE_SEPARATORS = [" "] * 12 + ["\n", "  ", "\t", "\r\n", "\x0b", "\x0c"]


def generate_text(seed: int, n_words: int) -> str:
    """Generate a random word sequence that is unique to the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def generate_overlapping_documents(seed: int, n_docs: int = 60) -> list[tuple]:
    """Generate documents from shared passages and noise, including null and duplicate IDs, rows and texts."""
    rng = random.Random(seed)

    def generate_noise(n_words: int) -> str:
        return "".join(
            rng.choice(VOCABULARY) + rng.choice(WHITESPACE_SEPARATORS)
            for _ in range(n_words)
        )

    passages = [generate_noise(rng.randint(5, 120)) for _ in range(8)] + [
        "ab " * 200,
        "z" * 500,
    ]

    def sample_chunk() -> str:
        passage = rng.choice(passages)
        return passage[
            rng.randrange(20) : len(passage) - rng.randrange(20)
        ] + generate_noise(rng.randrange(30))

    doc_ids = rng.sample(range(-9, 999), n_docs)
    rows = [
        (doc_id, "".join(sample_chunk() for _ in range(rng.randrange(4))))
        for doc_id in doc_ids
    ]
    null_or_blank_rows = [
        (1000, None),
        (1001, ""),
        (1002, " \n\t"),
        (None, None),
        (None, sample_chunk()),
        (None, sample_chunk()),
    ]
    id_edge_cases = [
        (-(2**63), passages[0]),
        (2**63 - 1, passages[0]),
        (1003, generate_text(1, 99)),
        (1003, generate_text(2, 99)),
    ]
    return [
        *rows,
        *null_or_blank_rows,
        *id_edge_cases,
        *[(1004, generate_text(3, 99))] * 2,
    ]


def documents(spark, rows, schema: str = DOCUMENT_SCHEMA):
    return create_dataframe(spark, rows, schema).repartition(3)


def stored(data_dir: str, *columns: str, table: str = "documents") -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns or ("doc_id", "text"))
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def to_bytes(text: str | None) -> bytes:
    return (text or "").encode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def get_removed_spans(removed: set[int]) -> list[tuple[int, int]]:
    starts, ends = (
        sorted(pos for pos in removed if pos + step not in removed) for step in (-1, 1)
    )
    return [(start, end + 1) for start, end in zip(starts, ends)]


def reference_drop_common_lines(
    rows, min_chars: int = 20, min_documents: int = 3
) -> list[tuple]:
    """Return each document's ID, remaining text, line count and dropped line count."""
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in to_bytes(text).split(b"\n"):
            doc_ids_by_line[line.strip().lower()].add(doc_id)

    def should_keep(doc_id, key: bytes) -> bool:
        if len(key.decode()) < min_chars or len(doc_ids_by_line[key]) < min_documents:
            return True
        return doc_id is not None and doc_id == max(doc_ids_by_line[key] - {None})

    results = []
    for doc_id, text in rows:
        lines = to_bytes(text).split(b"\n")
        retained_lines = [
            line for line in lines if should_keep(doc_id, line.strip().lower())
        ]
        results.append(
            (
                doc_id,
                b"\n".join(retained_lines).decode(),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def reference_drop_repeated_bytes(rows, window_size: int) -> list[tuple]:
    """Return each document's ID, remaining bytes, byte count, removed byte count and removed spans."""
    texts = [to_bytes(text) for _, text in rows]
    hashes_by_doc = [
        [
            hash(data[pos : pos + window_size])
            for pos in range(len(data) - window_size + 1)
        ]
        for data in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in hashes_by_doc for window_hash in doc_hashes
    )
    results = []
    for (doc_id, _), data, doc_hashes in zip(rows, texts, hashes_by_doc):
        start_spans = get_removed_spans(
            {
                pos
                for pos, window_hash in enumerate(doc_hashes)
                if counts[window_hash] > 1
            }
        )
        removed = {
            pos
            for start, end in start_spans
            for pos in range(start, end - 1 + window_size)
        }
        retained_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        )
        results.append(
            (
                doc_id,
                retained_bytes,
                len(data),
                len(removed),
                get_removed_spans(removed),
            )
        )
    return results


def reference_drop_repeated_words(rows, ngram_size: int) -> list[tuple]:
    """Return each document's ID, remaining text, word count, removed word count and removed spans."""

    def get_ngrams(text) -> list[tuple]:
        words = split_words(text)
        return [
            tuple(words[pos : pos + ngram_size])
            for pos in range(len(words) - ngram_size + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(text) if doc_id is not None else ():
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    results = []
    for doc_id, text in rows:
        starts = [
            pos
            for pos, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed = {pos + offset for pos in starts for offset in range(ngram_size)}
        retained_text = " ".join(
            word for pos, word in enumerate(split_words(text)) if pos not in removed
        )
        results.append(
            (
                doc_id,
                retained_text,
                len(split_words(text)),
                len(removed),
                get_removed_spans(removed),
            )
        )
    return results


def simhash(text: str | None) -> int:
    """Return the unsigned 64-bit SimHash fingerprint of the text."""
    words = to_bytes(text).lower().split()
    shingles = [words[pos : pos + 3] for pos in range(len(words) - 2)] or [
        words
    ] * bool(words)
    bit_strings = [
        f"{xxhash.xxh64(b' '.join(shingle), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * bits.count("1") > len(bits))) for bits in zip(*bit_strings)
        ),
        2,
    )


def reference_connected_components(fingerprints, max_distance: int) -> dict[int, int]:
    """Map each fingerprint to the smallest fingerprint in its connected component."""
    labels, unvisited = {}, sorted(set(fingerprints))
    while unvisited:
        component = [unvisited.pop(0)]
        for node in component:
            labels[node] = component[0]
            neighbors = {
                other
                for other in unvisited
                if ((node ^ other) % 2**64).bit_count() <= max_distance
            }
            component += neighbors
            unvisited = (
                [other for other in unvisited if other not in neighbors]
                if neighbors
                else unvisited
            )
    return labels


def reference_near_duplicates(rows, max_distance: int = 3) -> list[tuple]:
    """Return each document's ID, unsigned fingerprint and the smallest ID in its connected component."""
    fingerprints = [simhash(text) for _, text in rows]
    labels = reference_connected_components(fingerprints, max_distance)
    ids_by_label = defaultdict(set)
    for (doc_id, _), fp in zip(rows, fingerprints):
        ids_by_label[labels[fp]] |= {doc_id} - {None}
    return [
        (doc_id, fp, min(ids_by_label[labels[fp]], default=None))
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def reference_quality_metrics(text: str | None) -> tuple[int, ...]:
    """Count the words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )

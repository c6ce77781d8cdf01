"""Single-machine reference implementations of the corpus queries, keyed by document id."""

import base64
import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Callable
from fractions import Fraction
from itertools import combinations

import tiktoken

from logloom.llm.pretokens import SPLIT_PATTERN

Texts = dict[int, str | None]

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def build_reference_encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    enc = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return enc.encode_ordinary


def near_duplicates(
    texts: Texts, width: int, threshold: Fraction = Fraction(4, 5)
) -> dict:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles[doc_id] = {" ".join(words[start : start + width]) for start in starts}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if (
            min_size
            and min_size >= 0.99 * float(threshold) * max_size
            and clusters[a] is not clusters[b]
        ):
            overlap = len(shingles[a] & shingles[b])
            if overlap >= threshold * (min_size + max_size - overlap):
                merged = clusters[a] | clusters[b]
                clusters.update(dict.fromkeys(merged, merged))
    return {
        n: (len(shingles[n]), min(clusters[n]), n == min(clusters[n])) for n in texts
    }


def build_archive_records(pages: Texts) -> dict:
    first_id_by_payload, records = {}, {}
    for page_id, html in sorted(pages.items()):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        records[page_id] = (len(payload), digest, *type_and_ref)
    return records


def exact_duplicates(texts: Texts) -> dict:
    groups = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        groups[lowercase_ascii(text)].append(doc_id)
    return {
        n: (ids[-1], len(ids), n == ids[-1]) for ids in groups.values() for n in ids
    }


def tokenize_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text)))


def contamination(texts: Texts, items: list[tuple], window: int = 10) -> dict:
    """Return (word count, matched word positions, sorted item ids) for each document."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            items_by_ngram[words[start : start + window]].add(item_id)
    lengths = {len(words) for words in items_by_ngram}
    result = {}
    for doc_id, text in texts.items():
        words, matched_positions, matched_ids = tokenize_words(text), set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in items_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= items_by_ngram[words[start : start + length]]
        result[doc_id] = (
            len(words),
            matched_positions,
            sorted(map(str, matched_ids - {None})),
        )
    return result


def find_verified_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(pii_type: str, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
        if pii_type == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        if pii_type == "card":
            luhn = sum(digits[0::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            return 12 <= len(digits) <= 19 and luhn % 10 == 0
        return pii_type == "email" or 9 <= len(digits) <= 15

    spans = [
        (pii_type, *match.span())
        for pii_type, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def remove_repeated_substrings(texts: Texts, window: int) -> dict:
    """Return (byte count, removed spans, remaining bytes) for each document."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}

    def hash_windows(data: bytes) -> list[int]:
        return [
            hash(data[start : start + window])
            for start in range(len(data) - window + 1)
        ]

    counts = Counter(key for data in encoded.values() for key in hash_windows(data))
    result = {}
    for doc_id, data in encoded.items():
        mask = bytearray(len(data))
        for start, key in enumerate(hash_windows(data)):
            if counts[key] > 1:
                mask[start : start + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        result[doc_id] = (
            len(data),
            spans,
            bytes(b for b, masked in zip(data, mask) if not masked),
        )
    return result

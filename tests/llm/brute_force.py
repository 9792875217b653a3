"""Brute-force reference implementations of the operators. They share no code with the library."""

import hashlib
import os
import re
import string
import struct
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

from tokenizers import Tokenizer

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_NON_WHITESPACE = re.compile(r"[^\x20\x09-\x0D]+")
_ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Secret type -> (pattern, capture group to check, minimum length of that group).
_SECRET_RULES = {
    "assign": (re.compile(_ASSIGNMENT, re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_reference_tokenizer(name="word_bpe_49k.json"):
    return Tokenizer.from_file(tokenizer_file(name))


def packed(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def runs(words, size):
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def find_secrets(text):
    findings = [
        (secret_type, *match.span())
        for secret_type, (pattern, group, min_length) in _SECRET_RULES.items()
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def shingle_set(text, size):
    words = _NON_WHITESPACE.findall((text or "").translate(_LOWER))
    return set(runs(words, min(size, len(words)))) if words else set()


def near_duplicate_groups(texts, shingle_size, min_similarity):
    """Map each document id to its shingle count and the smallest id in its connected component."""
    shingles = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in shingles}
    threshold = Fraction(str(min_similarity))
    for a, b in combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2):
        if components[a] is not components[b] and (
            n_shared := len(shingles[a] & shingles[b])
        ):
            if n_shared >= threshold * (len(shingles[a]) + len(shingles[b]) - n_shared):
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingles[doc_id]), min(components[doc_id])) for doc_id in shingles
    }


def compute_contamination(texts, benchmark_items, ngram_size=10):
    """Return (word count, matched positions, matched benchmark item ids) for each text."""
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := _ALPHANUMERIC.findall((text or "").translate(_LOWER)):
            for item_ngram in runs(words, min(ngram_size, len(words))):
                ngram_index[item_ngram].add(item_id)
    results, widths = [], set(map(len, ngram_index))
    for text in texts:
        words = _ALPHANUMERIC.findall((text or "").translate(_LOWER))
        hit_positions = set()
        matched_ids = set()
        for width in widths:
            for start, ngram in enumerate(runs(words, width)):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + width))
                    matched_ids |= ngram_index[ngram]
        results.append(
            (len(words), hit_positions, sorted(map(str, matched_ids - {None})))
        )
    return results


def remove_repeats(texts, ngram_size=35):
    """Remove repeated n-grams; return (word count, removed positions, remaining text) per text."""
    tokenized_texts = [_NON_WHITESPACE.findall(text or "") for text in texts]
    ngram_counts = Counter(
        ngram for words in tokenized_texts for ngram in runs(words, ngram_size)
    )
    results = []
    for words in tokenized_texts:
        starts = [
            start
            for start, ngram in enumerate(runs(words, ngram_size))
            if ngram_counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(ngram_size)
        }
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append((len(words), removed_positions, remaining_text))
    return results


def top_k_inner_products(queries, vectors, k):
    """Return top-k (query id, rank, vector id, inner product) rows, clamping products to int64."""
    rows, limit = [], 2**63 - 1
    for query_id, query in queries:
        scored = sorted(
            (
                -max(-limit, min(sum(a * b for a, b in zip(query, vector)), limit)),
                vec_id,
            )
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(rows)

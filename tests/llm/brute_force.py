"""Brute-force reference implementations of the corpus reports, mapping document IDs to expected values."""

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

_ASCII_LOWERCASE_TABLE = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(sequence, width):
    return [tuple(sequence[i : i + width]) for i in range(len(sequence) - width + 1)]


def substring_dedup(docs, width=13):
    seen, expected = set(), {}
    for doc in sorted(docs, key=lambda doc: doc["doc_id"]):
        words = split_words(doc["text"])
        removed_positions = {
            i + k
            for i, ngram in enumerate(ngrams(words, width))
            if ngram in seen
            for k in range(width)
        }
        seen.update(ngrams(words, width))
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected[doc["doc_id"]] = (
            len(words),
            len(removed_positions),
            sha256(deduped_text),
        )
    return expected


def secret_scan(docs):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assignment_pattern, 2, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20),
        ("hex", r"[0-9a-f]+", 0, 24),
    )
    expected = {}
    for doc in docs:
        matches = sorted(
            (match.start(), rule_index, kind, match.end())
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, doc["text"] or "")
            if len(match[group]) >= min_length
        )
        counts = Counter(kind for _, _, kind, _ in matches)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in matches
        )
        expected[doc["doc_id"]] = (
            counts["assign"],
            counts["access"],
            counts["hex"],
            sha256(serialized_spans),
        )
    return expected


def jaccard_join(docs, width=5, threshold_pct=80):
    shingles_by_id, neighbors = {}, defaultdict(set)
    for doc in docs:
        tokens = split_words((doc["text"] or "").translate(_ASCII_LOWERCASE_TABLE))
        shingles_by_id[doc["doc_id"]] = (
            set(ngrams(tokens, min(width, len(tokens)))) if tokens else set()
        )
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingles_by_id.items(), 2
    ):
        overlap = len(left_shingles & right_shingles)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left_shingles) + len(right_shingles) - overlap
        ):
            neighbors[left_id].add(right_id)
            neighbors[right_id].add(left_id)
    components = {}
    for root in sorted(shingles_by_id):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root
                stack += neighbors[doc_id]
    return {
        doc_id: (len(shingles), components[doc_id], len(neighbors[doc_id]))
        for doc_id, shingles in shingles_by_id.items()
    }


def mix_targets(docs, weights=(5, 2, 1), max_copies=3):
    """Return the current and target word counts for each source."""
    word_counts = Counter()
    for doc in docs:
        word_counts[doc["source"]] += len(split_words(doc["text"]))
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    uncapped_weights, targets = {
        source: weights[i % len(weights)] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = Fraction(
            sum(word_counts.values()) - sum(targets.values()),
            sum(uncapped_weights.values()),
        )
        over_cap = [
            source
            for source, weight in uncapped_weights.items()
            if scale * weight > max_copies * word_counts[source]
        ]
        if not over_cap:
            targets |= {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
            return {
                source: (word_counts[source], float(target))
                for source, target in targets.items()
            }
        for source in over_cap:
            targets[source] = max_copies * word_counts[source]
            del uncapped_weights[source]


def decontamination(docs, items, width_fn=lambda length: min(length, 10)):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(_ASCII_LOWERCASE_TABLE),
        )

    item_ids_by_ngram = defaultdict(set)
    for item in items:
        if tokens := tokenize(item["text"]):
            for ngram in ngrams(tokens, width_fn(len(tokens))):
                item_ids_by_ngram[ngram].add(item["item_id"])
    widths = set(map(len, item_ids_by_ngram))
    expected = {}
    for doc in docs:
        tokens = tokenize(doc["text"])
        hit_positions = set()
        item_ids = set()
        for width in widths:
            for i, ngram in enumerate(ngrams(tokens, width)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(i, i + width))
                    item_ids |= item_ids_by_ngram[ngram] - {None}
        expected[doc["doc_id"]] = (
            len(tokens),
            len(hit_positions),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            bool(hit_positions),
        )
    return expected


def quality_signals(docs):
    expected = {}
    for doc in docs:
        text = doc["text"] or ""
        words, lines = split_words(text), [
            line for line in text.split("\n") if split_words(line)
        ]
        counts = Counter(ngrams(words, 5))
        repeated_positions = {
            i + k
            for i, ngram in enumerate(ngrams(words, 5))
            if counts[ngram] > 1
            for k in range(5)
        }
        signals = (
            len(words),
            sum(map(len, words)),
            sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)),
        )
        expected[doc["doc_id"]] = (
            *signals,
            len(repeated_positions),
            len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
        )
    return expected

"""Brute-force reference implementations that compute each operator's expected output."""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def without_repeated_lines(texts: list[str | None], min_lines: int) -> list[str | None]:
    """Remove runs of lines that repeat a run starting earlier, processing the texts in order."""
    seen, results = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        non_blank = [
            (number, content)
            for number, line in enumerate(lines)
            if (content := line.strip(" \t\v\f\r"))
        ]
        deleted = set()
        for i in range(len(non_blank) - min_lines + 1):
            line_numbers, run = zip(*non_blank[i : i + min_lines])
            if run in seen:
                deleted.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(run)
        results.append(
            "\n".join(
                line for number, line in enumerate(lines) if number not in deleted
            )
            if text
            else text
        )
    return results


def deduplicate_lines(texts: list[str | None]) -> list[str | None]:
    """Keep each line's first occurrence across the ordered texts, dropping blank lines between two duplicates."""
    seen, results = set(), []
    for text in texts:
        output_lines = []
        pending_blanks = []
        after_duplicate = False
        for line in (text or "").split("\n"):
            if not (content := line.strip(" \t\v\f\r")):
                pending_blanks.append(line)
                continue
            if content not in seen:
                output_lines += [*pending_blanks, line]
            elif not after_duplicate:
                output_lines += pending_blanks
            pending_blanks = []
            after_duplicate = content in seen
            seen.add(content)
        results.append("\n".join(output_lines + pending_blanks) if text else text)
    return results


def compute_contamination(
    docs: list[tuple], items: list[tuple], window: int = 13
) -> list[tuple]:
    """Return each document's id, word count, matched word positions and matching benchmark item ids."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for i in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[words[i : i + window]].add(item_id)
    widths = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for width in widths:
            for i in range(len(words) - width + 1):
                if words[i : i + width] in item_ids_by_ngram:
                    hit_positions.update(range(i, i + width))
                    matched_ids |= item_ids_by_ngram[words[i : i + width]]
        results.append(
            (
                doc_id,
                len(words),
                tuple(sorted(hit_positions)),
                tuple(sorted(matched_ids - {None})),
            )
        )
    return results


def without_repeated_substrings(docs: list[tuple], width: int) -> list[tuple]:
    """Return each document's id, size in bytes, removed byte ranges and remaining bytes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for i in range(len(data) - width + 1):
            first_doc_ids.setdefault(data[i : i + width], doc_id)
    results = []
    for doc_id, data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if doc_id is not None and first_doc_ids[data[i : i + width]] < doc_id:
                mask[i : i + width] = b"\1" * width
        spans = tuple(run.span() for run in re.finditer(b"\1+", mask))
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(byte for byte, removed in zip(data, mask) if not removed),
            )
        )
    return results


def simhash(text: str | None, width: int = 4) -> int:
    words = WORD.findall(lower_ascii(text))
    shingles = (
        [words[i : i + width] for i in range(max(len(words) - width + 1, 1))]
        if words
        else []
    )
    columns = zip(
        *(
            f"{xxhash.xxh64(' '.join(shingle).encode(), seed=42).intdigest():064b}"
            for shingle in shingles
        )
    )
    return int(
        "0"
        + "".join(
            "1" if 2 * column.count("1") > len(shingles) else "0" for column in columns
        ),
        2,
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    roots = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Find emails, IP addresses, card numbers and international phone numbers with simple backtracking regexes."""

    def digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: all(int(octet) <= 255 for octet in match.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(digits(match)) <= 19
            and is_luhn_valid(digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def compute_capped_targets(
    sizes: dict, weights: dict, volume: float, max_epochs: int
) -> dict:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    targets, budget, active = (
        dict.fromkeys(sizes, 0.0),
        volume * sum(sizes.values()),
        {s for s in sizes if weights[s]},
    )
    while active:
        targets |= {
            source: budget * weights[source] / sum(weights[s] for s in active)
            for source in active
        }
        if not (
            capped := {
                source
                for source in active
                if targets[source] > max_epochs * sizes[source]
            }
        ):
            break
        targets |= {source: max_epochs * sizes[source] for source in capped}
        budget, active = (
            budget - sum(targets[source] for source in capped),
            active - capped,
        )
    return targets


def hard_negatives(
    rows: list[tuple], every=50, positives=5, negatives=3, window=(50, 95)
) -> list[tuple]:
    """Mine triplets from (id, embedding, label) rows by scoring each anchor against every vector."""
    points = {}
    for vec_id, embedding, label in rows:
        if None not in (vec_id, embedding, label) and all(
            x is not None and math.isfinite(x) for x in embedding
        ):
            point = label, [math.floor(256 * x) for x in embedding]
            points[vec_id] = min(point, points.get(vec_id, point))
    triplets = []
    for anchor_id in (vec_id for vec_id in points if vec_id % every == 0):
        anchor_label, anchor = points[anchor_id]
        scores = {
            id_: sum(x * y for x, y in zip(anchor, vector))
            for id_, (_, vector) in points.items()
        }
        ranked_ids = sorted(
            points.keys() - {anchor_id}, key=lambda id_: (-scores[id_], id_)
        )
        negative_ids = [id_ for id_ in ranked_ids if points[id_][0] != anchor_label]
        for pos_id in [id_ for id_ in ranked_ids if points[id_][0] == anchor_label][
            :positives
        ]:
            lower, upper = (percent * scores[pos_id] for percent in window)
            hard_ids = [
                id_ for id_ in negative_ids if lower <= 100 * scores[id_] <= upper
            ][:negatives]
            triplets += [
                (anchor_id, pos_id, n, id_, scores[pos_id], scores[id_])
                for n, id_ in enumerate(hard_ids, 1)
            ]
    return triplets


def apply_fill_in_middle(
    doc_id: int | None,
    text: str | None,
    seed: int = 1,
    sentinels=("<P>", "<M>", "<S>"),
    unit="(?s).",
) -> tuple:
    """Apply fill-in-the-middle by slicing and return (text length, form, prefix length, middle length, output)."""
    text, digest = text or "", sha256(f"{seed}:{doc_id}")
    *cut_hashes, rate_hash, order_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if (
        doc_id is None
        or not text
        or any(token in text for token in sentinels)
        or rate_hash % 100 >= 90
    ):
        return len(text), "plain", None, None, text
    boundaries = [0, *(match.end() for match in re.finditer(unit, text))]
    low, high = sorted(
        boundaries[cut_hash % len(boundaries)] for cut_hash in cut_hashes
    )
    prefix, middle, suffix = (
        token + part
        for token, part in zip(sentinels, (text[:low], text[low:high], text[high:]))
    )
    form, context = (
        ("spm", suffix + prefix) if order_hash % 100 < 20 else ("psm", prefix + suffix)
    )
    return len(text), form, low, high - low, context + middle


def find_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Find credential assignments, access keys and hexadecimal strings, sorted by start offset."""
    detectors = {
        "assign": (
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            12,
        ),
        "access": (r"(AKIA[A-Z0-9]+)", 18),
        "hex": (r"([0-9a-f]+)", 16),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])

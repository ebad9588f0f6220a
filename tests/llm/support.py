"""Synthetic texts and brute-force reference implementations shared by the corpus tests."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby
from operator import eq

DOCUMENT_SCHEMA = "doc_id long, source string, text string"

# Synthetic edge cases: unusual whitespace, combining marks, wide characters and special token literals.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "a",
    ".",
    "It's  two  spaces, isn't it?\n\n Yes.\tNo,maybe... 12,345.67 ",
    "no break   wide　 space  line\x85 next\x1c unit\x00 nul",
    "Été ÉTÉ İstanbul ΟΔΟΣ straße ́mark 漢字かな 👩‍👩‍👧 ٣٤",
    "before <|endoftext|> after  <|startoftext|>x<|ENDOFTEXT|>.",
    "a" * 301 + " " + "ab" * 200,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def digest(text):
    return sha256(text.encode()).hexdigest()


def generate_text(seed, num_words):
    """Generate a text of random words with very few repeats."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bdeiklmnorstu", k=rng.randint(3, 9)))
        for _ in range(num_words)
    )


def make_near_duplicate(text, seed):
    """Replace 1% of the words in the text, preserving about 90% of its five-word shingles."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), len(words) // 100):
        words[position] = re.sub(
            "^[a-z]+", generate_text(f"{seed}/{position}", 1), words[position]
        )
    return " ".join(words)


def reference_remove_frequent_lines(documents, normalize, is_frequent):
    """Return the text of each (id, host, text) with its frequent lines removed.

    `is_frequent` receives the number of the host's pages that contain the line and the host's total page count.
    """
    pages_per_host = Counter(host for _, host, _ in set(documents))
    pages_per_line = Counter()
    for _, host, text in set(documents):
        pages_per_line.update(
            {
                (host, normalize(line))
                for line in (text or "").split("\n")
                if split_words(line)
            }
        )

    def should_keep(host, line):
        return not (
            split_words(line)
            and is_frequent(pages_per_line[host, normalize(line)], pages_per_host[host])
        )

    return [
        text and "\n".join(line for line in text.split("\n") if should_keep(host, line))
        for _, host, text in documents
    ]


def reference_connected_components(ids, edges):
    """Map each id to the smallest id in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in ids}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def reference_periodic_runs(words, min_words=12):
    """Return each periodic run in `words` as (start, length, period), checking every period at every position."""
    min_period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_match, group in groupby(map(eq, words, words[period:])):
            group_size = len(list(group))
            if is_match and group_size + period >= max(min_words, 2 * period):
                min_period_by_span.setdefault((start, group_size + period), period)
            start += group_size
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words, runs):
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_positions)


def reference_trie_nodes(conversations):
    """Compute the expected `prefix_digests` rows by listing the conversations that share each prefix.

    `conversations` maps each conversation id to a list of (role, text) turns.
    """
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    nodes = []
    for prefix, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        saved_chars = sum(
            (len(ids_by_prefix[other]) - 1) * len(other[-1][1])
            for other in subtree
            if other
        )
        terminal_digest = digest(
            ",".join(
                str(conv_id)
                for conv_id in ids
                if len(conversations[conv_id]) == len(prefix)
            )
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        num_leaves = sum(not child_counts[other] for other in subtree)
        nodes.append(
            (
                ids[0],
                len(prefix),
                parent,
                len(ids),
                child_counts[prefix],
                num_leaves,
                saved_chars,
                terminal_digest,
            )
        )
    return sorted(nodes)

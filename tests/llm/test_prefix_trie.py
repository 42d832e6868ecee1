"""The trie of conversations against a plain tree of tuples. All turns are made up."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from tickforge.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_tree(chats):
    members = defaultdict(list)
    for c in sorted(chats):
        for d in range(len(chats[c]) + 1):
            members[chats[c][:d]].append(c)
    children = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for k, m in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", k[-1][1])) if k else 0
        for d in range(len(k) + 1):
            leaves[k[:d]] += k not in children
            saved[k[:d]] += (len(m) - 1) * words
    return sorted((m[0], len(k), members[k[:-1]][0] if k else -1, len(m), children[k], leaves[k], saved[k],
                   hashlib.sha256(",".join(str(c) for c in m if len(chats[c]) == len(k)).encode()).hexdigest())
                  for k, m in members.items())


def report(spark, rows, conversations=None):
    turns = prefix_trie.encode_turns(spark.createDataFrame(rows, TURNS))
    found = prefix_trie.trie_report(turns, conversations).collect()
    return sorted((r["conv_id"], r["depth"], -1 if r["parent_conv_id"] is None else r["parent_conv_id"], r["n_convs"],
                   r["n_children"], r["n_leaves"], r["saved_tokens"], r["ends_sha256"]) for r in found)


def test_nodes_match_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "RUN", 2)
    rng = random.Random(1)
    said = [("user", "hello there"), ("assistant", "yes \t no"), ("user", ""), (None, "one two three"), ("user", None)]
    chats = {c: [rng.choice(said[:3]) for _ in range(rng.randrange(1, 9))] for c in range(60)}
    shared = [rng.choice(said) for _ in range(45)]
    chats |= {c: shared[:rng.randrange(30, 46)] + [("user", f"end {c % 3}")] for c in range(60, 70)}
    chats |= {c: [said[0]] for c in range(70, 170)} | {-5: [said[0], said[1]]}
    rows = [(c, i if i else None, *t) for c, turns in chats.items() for i, t in enumerate(turns)]
    rng.shuffle(rows)
    silent = {900: [], 901: []}
    ids = spark.createDataFrame([(c,) for c in [*chats, *silent, 900, None]], "conv_id long")
    want = plain_tree({c: tuple((r or "", t or "") for r, t in turns) for c, turns in (chats | silent).items()})
    assert report(spark, [*rows, (None, 0, "user", "no conversation")], ids) == want


def test_ties_and_repeated_rows_have_one_order(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "b"), (1, 0, "user", "b"), (2, 0, "user", "b"), (2, 0, "user", "a"),
            (2, 0, "user", "b")]
    found = report(spark, rows)
    assert [r[:4] for r in found] == [(1, 0, -1, 2), (1, 1, 1, 2), (1, 2, 1, 2), (1, 3, 1, 2)]
    assert found == report(spark, rows[::-1])


def test_no_conversations_give_no_nodes(spark):
    assert report(spark, []) == []

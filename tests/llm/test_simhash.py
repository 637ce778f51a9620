import random

import xxhash

from propensia.llm import simhash

SCHEMA = "doc_id long, text string, print string"


def plain_fingerprint(text, n=4):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    runs = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], radius: int) -> dict[int, int]:
    """The smallest id within reach, by comparing all pairs."""
    found = {i: i for i in prints}
    while True:
        new = {i: min(found[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= radius) for i in prints}
        if new == found:
            return found
        found = new


def test_documents_against_all_pairs(spark):
    rng = random.Random(4)
    base = [[rng.choice("alpha beta Gamma delta é zeta eta theta iota".split()) + str(rng.randint(0, 99)) for _ in range(300)] for _ in range(12)]
    texts = [None, "", " \n", "one", "One", "two words", "\u00a0", "long " * 70_000]
    for words in base:
        for _ in range(6):
            words = [*words]
            words[rng.randrange(300)] = "changed"
            texts.append(rng.choice(" \n\t").join(words))
    rows = [(i * 7 % 1009, t, "") for i, t in enumerate(texts)]
    out = {r["doc_id"]: (r["print"] & (1 << 64) - 1, r["component_id"]) for r in simhash.near_duplicates(
        spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {i: p for i, (p, _) in out.items()} == prints
    assert {i: c for i, (_, c) in out.items()} == groups(prints, 4)
    assert len(set(groups(prints, 4).values())) < len(rows) - 20


def test_chains_and_crowds_within_a_tree():
    rng, tree = random.Random(1), simhash.BkTree(4)
    values = {rng.getrandbits(64) for _ in range(40)}
    for v in [*values]:
        for _ in range(20):
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                v ^= 1 << bit
            values.add(v)
    values = list(values)
    rng.shuffle(values)
    for v in values:
        tree.add(v)
    expected = groups({v: v for v in values}, 4)
    tops: dict[int, set] = {}
    for v in values:
        tops.setdefault(tree.group(v), set()).add(expected[v])
    assert all(len(s) == 1 for s in tops.values()) and len(tops) == len(set(expected.values()))


def test_long_chain_of_links_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(101, 100)], "a long, b long")
    assert dict(simhash.components(links).collect()) == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_one_of_each_group_stays(spark):
    docs = spark.createDataFrame([(5, "a b c d e", "x"), (3, "A b  c d e", "x"), (9, "f g h i", "x")], SCHEMA)
    out = simhash.without_near_duplicates(docs)
    assert out.columns == docs.columns and sorted(r[0] for r in out.collect()) == [3, 9]
    assert simhash.without_near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_where_ids_are_repeated_or_missing(spark):
    texts = ["a b c d e", "f g h i", "k l m n", "o p q r"]
    rows = [(5, 0), (5, 1), (3, 0), (7, 2), (7, 2), (None, 2), (None, 3), (None, 3)]
    out = simhash.without_near_duplicates(spark.createDataFrame([(i, texts[t], "x") for i, t in rows], SCHEMA))
    assert sorted((r[1], r[0]) for r in out.collect()) == [*zip(texts, [3, 5, 7, None])]

"""Near duplicates, fingerprints, mixing and packing against plain statements of their results."""

import hashlib
import math
import random
import zlib
from array import array
from collections import Counter, defaultdict

import pytest

from textflow.llm import fingerprints, mixing, near_dups, packing
from textflow.llm.common import pick


def _texts(n=60, seed=1):
    """Made-up texts: random words, near copies, exact copies, and odd rows."""
    rng = random.Random(seed)
    texts = []
    for i in range(n):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(3, 80))]
        texts.append(" ".join(words))
        if i % 3 == 0:
            words[rng.randrange(len(words))] = "changed"
            texts.append("  ".join(words).upper())
    return texts + [None, "", " \t", "one", "One", texts[0]]


def test_near_duplicates_match_all_pairs(make_docs):
    texts = _texts()
    sets = {}
    for i, t in enumerate(texts, 1):
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    rows = near_dups.link_documents(make_docs(*texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == component
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (component[r.doc_id] == r.doc_id) for r in rows)


def test_connected_paths(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(90, 80)], "a long, b long")
    found = {r.node: r.component for r in near_dups.connected(edges).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, 90: 80}


def test_fingerprints(make_docs):
    texts = ["a b c " * 9, "a b c " * 9, None, "", "x y z é", "q " * 5000]
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(make_docs(*texts)).collect()}
    for i, t in enumerate(texts, 1):
        t, following = t or "", texts[(i - 2) % len(texts)] or ""
        third = len(t) // 3
        edited = t[:len(t) - third] + following[:third]
        assert rows[i].n_chars == len(t)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[1].fingerprint == rows[2].fingerprint and rows[2].near_next == 1.0
    assert rows[4].near_next == 1.0 and rows[5].near_next == 0.0


def test_likeness_estimates_generalised_jaccard(make_docs):
    rng = random.Random(3)
    a, b = Counter(), Counter()
    for i in range(300):
        a[f"t{i}"], b[f"t{i}"] = rng.randrange(4), rng.randrange(4)
    docs = make_docs(" ".join(a.elements()), " ".join(b.elements()))
    one, two = (r.samples for r in fingerprints.fingerprints(pick(docs, "doc_id", "text"), ["doc_id"], "text", 256)
                .orderBy("doc_id").collect())
    want = sum((a & b).values()) / sum((a | b).values())
    assert abs(sum(map(str.__eq__, one, two)) / 256 - want) < 0.1


def test_mix_meets_targets(make_docs):
    rng = random.Random(2)
    docs = [(" ".join("w" * rng.randrange(1, 200)), rng.choice(["a", "b", "b", "b", "c", None])) for _ in range(300)]
    rows = mixing.mix_sources(make_docs(*docs, (None, "a"), ("", "d"))).collect()
    assert len(rows) == 302 and all(r.taken == r.copies * r.size <= 2 * r.size for r in rows)
    source = {i: s for i, (_, s) in enumerate([*docs, (None, "a"), ("", "d")], 1)}
    taken, sizes, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        taken[source[r.doc_id]] += r.taken
        sizes[source[r.doc_id]] += r.size
        target[source[r.doc_id]] = r.target
    # Plain resharing: full sources keep their limit, the rest share what is left by weight.
    weight = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    full, total = set(), 1.5 * sum(sizes.values())
    while True:
        level = (total - sum(2 * sizes[s] for s in full)) / sum(w for s, w in weight.items() if s not in full)
        more = {s for s in weight if s not in full and weight[s] * level > 2 * sizes[s]}
        if not more:
            break
        full |= more
    for s in weight:
        want = 2 * sizes[s] if s in full else weight[s] * level
        assert abs(target[s] - want) < 1e-6 and abs(taken[s] - want) <= max(3, 0.02 * want)


def test_likeness_of_long_texts(make_docs):
    common = {f"t{i}": 10_000 // i for i in range(1, 500)}
    a, b = (Counter(common | {f"{side}{i}": 1 for i in range(40_000)}) for side in "ab")
    docs = make_docs(*(" ".join(c.elements()) for c in (a, b)))
    one, two = (r.samples for r in fingerprints.fingerprints(pick(docs, "doc_id", "text"), ["doc_id"], "text", 1024)
                .orderBy("doc_id").collect())
    want = sum((a & b).values()) / sum((a | b).values())
    assert abs(sum(map(str.__eq__, one, two)) / 1024 - want) < 0.045


def test_mix_keeps_the_length_profile(make_docs):
    # The favoured source has the long texts, so equal rates within sources would lengthen the mix.
    docs = [("w " * 2 ** k, source) for source, longest, times in (("a", 9, 1), ("b", 7, 3), ("c", 6, 3))
            for k in range(3, longest + 1) for _ in range(times * 2 ** (11 - k))]
    rows = mixing.mix_sources(make_docs(*docs), share=0.5).collect()
    mean = lambda words: sum(words(r) * math.log2(r.size) for r in rows) / sum(map(words, rows))
    profile, mixed = mean(lambda r: r.size), mean(lambda r: r.taken)
    equal = mean(lambda r: r.size * r.target / r.source_size)
    assert abs(mixed - profile) < 0.05 < 0.2 < abs(equal - profile)
    taken = defaultdict(int)
    for r in rows:
        taken[docs[r.doc_id - 1][1], r.target] += r.taken
    assert len(taken) == 3 and all(abs(n - target) <= 8 for (_, target), n in taken.items())


@pytest.mark.parametrize("share", [0.5, 1.5])
def test_mix_with_one_very_long_document(make_docs, share):
    rows = mixing.mix_sources(make_docs(*["w " * 50] * 200, "w " * 4000), share=share).collect()
    lack = rows[0].target - sum(r.taken for r in rows)
    assert len(rows) == 201 and abs(rows[0].target - share * 14_000) < 1e-6
    assert -1e-6 <= lack < 50


def test_packing_round_trip(spark, make_docs, tokenizer_dir):
    from tokenizers import Tokenizer
    texts = _texts() + ["long text " * 3000, "a  b \n c\t\td", "<|endoftext|> as text"]
    rows = packing.pack_documents(spark, make_docs(*texts), tokenizer_dir).collect()
    encode = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json").encode
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        pieces[r.doc_id][r.piece] = r
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in enumerate(texts, 1):
        ids, at = encode(t or "", add_special_tokens=False).ids + [2], 0
        for _, p in sorted(pieces[i].items()):
            assert p.start == at and p.ids_crc32 == zlib.crc32(array("I", ids[at:at + p.length]).tobytes())
            assert p.length == 1024 or p.piece == 0
            at += p.length
        assert at == len(ids)
    for places in sequences.values():
        ends = [0] + [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 1024
    assert len(sequences) <= 1.1 * sum(r.length for r in rows) / 1024 + 1


def test_plans_are_tight():
    rng = random.Random(5)
    counts = Counter(min(1024, int(rng.lognormvariate(6, 1)) + 1) for _ in range(50_000))
    runs = packing.plan_sequences(counts)
    used = max(first + n for _, _, n, first, _ in runs)
    assert used <= 1.02 * sum(k * n for k, n in counts.items()) / 1024


def test_empty_tables(spark, make_docs, tokenizer_dir):
    from textflow.llm import pii, secret_scan
    none = make_docs("x").where("false")
    for result in (near_dups.link_documents(none), fingerprints.fingerprint_edits(none), mixing.mix_sources(none),
                   packing.pack_documents(spark, none, tokenizer_dir), pii.find_personal_data(none),
                   secret_scan.find_secrets(none)):
        assert result.collect() == []

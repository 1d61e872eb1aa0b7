"""Resampling, spelling variants and packing along a curve, against plain versions on made-up texts."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from textflow.llm import curve_packing, resampling, spelling

LONG = "Lorem ipsum " * 20_000
TEXTS = ["The Cat's 2 hats, the café", "the cat " * 15, "rare words only here " * 6, None, "", " \t\x00.", LONG,
         "the cat " * 15, "ÀÉ naïve 日本 the_cat " * 8]


def _features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


def _expected_draw(docs, target, percent, longest, buckets=10_000):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s, t = (Counter(bucket(f) for text in texts for f in _features(text, longest)[1]) for texts in (docs, target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for i, text in enumerate(docs, 1):
        words, features = _features(text, longest)
        weight = sum(gain(bucket(f)) for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), words])
    fit = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k for k, r in enumerate(fit[:percent * len(fit) // 100], 1)}
    return [(*r[:4], ranks.get(r[0])) for r in rows]


@pytest.mark.parametrize("longest, percent", [(1, 60), (3, 100)])
def test_draw_equals_plain_version(make_docs, longest, percent):
    target = ["the cat sat", None, "naïve café"]
    drawn = resampling.draw_like(make_docs(*TEXTS), make_docs(*target), percent=percent, longest=longest)
    assert sorted(map(tuple, drawn.collect())) == _expected_draw(TEXTS, target, percent, longest)


def test_draw_prefers_documents_like_the_target(make_docs):
    rng = random.Random(4)
    topics = [[f"{name}{i}" for i in range(50)] for name in ("sport", "tax")]
    texts = [" ".join(rng.choices(topics[i % 2], k=40)) for i in range(400)]
    drawn = resampling.draw_like(make_docs(*texts), make_docs(" ".join(topics[1] * 5)), percent=25)
    ids = [r.doc_id for r in drawn.where("rank is not null").collect()]
    assert len(ids) == 100 and sum(i % 2 == 0 for i in ids) > 75


def test_draw_from_no_documents(make_docs):
    assert resampling.draw_like(make_docs(), make_docs("a b")).count() == 0
    assert resampling.draw_like(make_docs("a b " * 20), make_docs(), percent=100).first()["rank"] == 1


def _expected_variants(texts):
    counts = Counter()
    for i, text in enumerate(texts, 1):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            if h % 97 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    cuts = defaultdict(set)
    for w in words:
        for i in range(len(w)):
            cuts[w[:i] + w[i + 1:]].add((w, i))
    near = defaultdict(set)
    for w in words:
        for i in range(len(w)):
            cut = w[:i] + w[i + 1:]
            near[w] |= {v for v, j in cuts[cut] if j == i and v != w}
            if cut in words:
                near[w].add(cut)
                near[cut].add(w)
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * n else None
    rows = []
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return sorted(rows)


@pytest.mark.parametrize("block", [spelling.BLOCK, 7])
def test_variants_equal_plain_version(make_docs, block):
    rng = random.Random(7)
    stems = ["".join(rng.choices("abé", k=rng.randint(5, 7))) for _ in range(150)] + ["aaaaa", "aaaaaa", "aaaaaaa"]
    texts = [" ".join(rng.choices(stems, weights=[1 / (i + 1) for i in range(len(stems))], k=300)) for _ in range(12)]
    texts += [None, "", "Word,WORD word ÷×", "x" * 100_000, ("y" * 5_000 + " ") * 3, texts[0]]
    expected = _expected_variants(texts)
    assert sum(r[4] for r in expected) > 100 and any(r[1] and r[1] != r[2] for r in expected)
    assert sorted(map(tuple, spelling.group_variants(make_docs(*texts), block=block).collect())) == expected


def test_variants_of_no_documents(make_docs):
    assert spelling.group_variants(make_docs()).count() == 0


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_neighbours(axes, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes, indexing="ij"), -1).reshape(-1, axes)
    keys = curve_packing.hilbert_key(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_packing_along_curve_is_whole(make_docs, tokenizer_dir):
    from tokenizers import Tokenizer
    texts = [*TEXTS, *("some text number %d with more words" % i * (i % 9) for i in range(300))]
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    rows = curve_packing.pack_along_curve(make_docs(*texts), tokenizer_dir).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(pieces) == set(range(1, len(texts) + 1))
    for i, text in enumerate(texts, 1):
        ids, at = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            at += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start:at].tobytes())
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024 and at & (at - 1) == 0
    assert curve_packing.pack_along_curve(make_docs(), tokenizer_dir).count() == 0


def test_neighbours_share_sequences(make_docs, tokenizer_dir):
    rng = random.Random(9)
    topics = [[f"{a}{b}" for b in ("ing", "ed", "er", "s", "ly", "ness")] for a in ("paint", "cook", "garden", "sail")]
    texts = [" ".join(rng.choices(topics[i % 4], k=60)) for i in range(400)]
    rows = curve_packing.pack_along_curve(make_docs(*texts), tokenizer_dir).collect()
    shared = defaultdict(Counter)
    for r in rows:
        shared[r.sequence_id][r.doc_id % 4] += r.length
    pure = sum(max(c.values()) for c in shared.values()) / sum(sum(c.values()) for c in shared.values())
    assert pure > 0.8

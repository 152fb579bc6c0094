"""The operators' answers against plain statements of the same rules, on small made-up tables."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from leadloom.llm import leaks, lines, pieces, quality, repeats, shards, simhash, tokens

BLANK = " \t\n\x0b\x0c\r"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def unique(rows):
    """Rows with ids of their own, where a rule names documents by id."""
    return [(k, t) for k, (_, t) in enumerate(rows)]


def test_recurring_lines(docs, odd_rows):
    rows, holders = unique(odd_rows), defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[lower(line.strip(BLANK))].add(i)
    want = {}
    for i, text in rows:
        keep = [x for x in (text or "").split("\n") if not (
            len(k := lower(x.strip(BLANK))) >= 20 and len(holders[k]) >= 3 and max(holders[k]) != i)]
        want[i] = "\n".join(keep)
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs(rows)).collect()}
    assert got == want and any(got[i] != (t or "") for i, t in rows)


def test_quality_counts(docs, odd_rows):
    rows = unique(odd_rows)
    got = {r.doc_id: r.quality for r in quality.judge_quality(docs(rows)).collect()}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often, covered = Counter(windows), set()
        for at, w in enumerate(windows):
            covered |= {at, at + 1, at + 2} if often[w] > 1 else set()
        full = [x for x in (text or "").split("\n") if x.strip(BLANK)]
        q = got[i]
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(full) - len(set(full)), len(covered))
        assert q.base_failed == (len(words) < 50 or len(covered) > 0.5 * len(words))
        assert not (q.kept and q.base_failed)


def test_votes_find_the_hidden_class():
    """Made-up votes: three good rules, one coin and one that mostly abstains."""
    rng, seen = random.Random(1), Counter()
    truth = []
    for _ in range(4000):
        good = rng.random() < 0.8
        says = lambda right: (1 if good else -1) * (1 if rng.random() < right else -1)
        votes = (says(0.9), says(0.85), says(0.8), says(0.5), says(0.9) if rng.random() < 0.2 else 0)
        truth.append((votes, good))
        seen[votes] += 1
    model = quality.fit_votes(seen.items())
    odds = lambda votes: np.log(model.prior / (1 - model.prior)) + sum(
        np.log(g[v] / b[v]) for g, b, v in zip(model.given_good, model.given_bad, votes, strict=True))
    assert abs(model.prior - 0.8) < 0.05
    assert sum((odds(v) > 0) == good for v, good in truth) / len(truth) > 0.92


def test_quality_on_labelled_documents(spark, sf01):
    """Held-out accuracy: labels are never read by the rules."""
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    judged = quality.judge_quality(docs, ["doc_id"]).where("not quality.base_failed")
    rows = judged.join(spark.read.parquet(os.path.join(sf01, "labels.parquet")), "doc_id").collect()
    assert sum(r.quality.kept == bool(r[2]) for r in rows) / len(rows) > 0.95


def test_near_copies_are_linked_over_chains(docs, odd_rows, spark):
    rows = unique(odd_rows)
    got = {r.doc_id: r for r in simhash.group_near_copies(docs(rows)).collect()}
    prints = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[i].fingerprint == f"{prints[i]:016x}"
    groups = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            groups[i] = min(groups[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    assert {i: r.component_id for i, r in got.items()} == groups
    assert sum(r.first for r in got.values()) == len(set(groups.values()))

    # A chain of fingerprints, each two bits from the next, and one apart.
    chain = [0]
    for k in range(30):
        chain.append(chain[-1] ^ (3 << 2 * k))
    df = spark.createDataFrame([(x,) for x in [*chain, -1]], "print long")
    from leadloom.operators.components import connected_components
    roots = connected_components(simhash.neighbours(df)).collect()
    assert {r.node: r.root for r in roots} == {x: min(chain) for x in chain}


@pytest.mark.parametrize("block_chars", [4_000_000, 40])
def test_benchmark_windows(docs, spark, odd_rows, block_chars):
    rows = unique(odd_rows)
    long_text = rows[9][1].split()
    items = [(1, " ".join(long_text[50:75])), (2, "the of"), (3, rows[12][1][:200]), (4, "!?"), (10, " ".join(long_text[60:90])), (5, "absent words")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        n = min(10, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[k:k + n])].add(str(item))
    df = leaks.find_leaks(docs(rows), spark.createDataFrame(items, "item_id long, text string"), block_chars=block_chars)
    got = {r.doc_id: r.leak for r in df.collect()}
    for i, text in rows:
        words, hit, found = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if owners := windows.get(tuple(words[k:k + n])):
                    hit |= {*range(k, k + n)}
                    found |= owners
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(words), len(hit), sorted(found)), i


def test_repeated_passages(docs):
    rng = random.Random(3)
    words = ["ab" * rng.randrange(1, 4) + rng.choice("cdé") for _ in range(300)]
    text = lambda n: "".join(rng.choices(words, k=n))
    p, q = text(130), text(200)
    rows = [(0, "a" * 1000), (1, text(200) + p + text(50)), (2, p[20:] + text(30)), (3, q + "x" + q), (4, q[:450] + "y" + q[460:]),
            (5, "a" * 399), (6, ""), (7, "abc" * 200 + text(20)), (8, p), (9, p + q), (10, p[:401]), (11, None), (12, "b" * 400)]
    data = {i: (t or "").encode() for i, t in rows}
    often = Counter(t[k:k + 400] for t in data.values() for k in range(len(t) - 399))
    got = {r.doc_id: r for r in repeats.cut_repeats(docs(rows)).collect()}
    for i, t in data.items():
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 399):
            if often[t[k:k + 400]] > 1:
                gone[k:k + 400] = True
        assert got[i].kept == bytes(b for b, g in zip(t, gone, strict=True) if not g), i
        assert sum(s["to"] - s["from"] for s in got[i].removed) == gone.sum()
        assert len(got[i].removed) == np.count_nonzero(np.diff(np.concatenate([[0], gone])) == 1)


def test_shards_are_even_and_keep_groups(docs):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(1, 400) + str(i)) for i in range(1500)] + [(2000 + i, "the same text") for i in range(40)]
    rows += [(3000 + i, "hot " * 150) for i in range(700)]
    got = shards.assign_shards(docs(rows), 8).collect()
    size, slots = Counter(), defaultdict(list)
    for r in got:
        assert r.size == len(r.text.encode()) + 1
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(size) == set(range(8))
    assert max(size.values()) < 1.03 * min(size.values())
    assert len({r.shard for r in got if r.text == "the same text"}) == 1


def test_a_text_of_under_a_shard_stays_whole(docs):
    rows = [(i, f"one two\n{i:04}") for i in range(600)] + [(1000 + i, "one two\nsame") for i in range(100)]
    got = shards.assign_shards(docs(rows), 5).collect()  # a shard has room for 140 rows
    assert len({r.shard for r in got if r.doc_id >= 1000}) == 1
    assert max(Counter(r.shard for r in got).values()) <= 142


def test_repeats_within_texts_of_several_chunks(docs):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choices("abcdefgh \n", k=n))
    shared, size = text(1000), (1 << 19) - 500
    # The shared passage spans the place where the second chunk starts.
    rows = [(1, text(size) + shared + text(70_000)), (2, text(100) + shared), (3, None)]
    got = {r.doc_id: [(s["from"], s["to"]) for s in r.removed] for r in repeats.cut_repeats(docs(rows)).collect()}
    assert got == {1: [(size, size + 1000)], 2: [(100, 1100)], 3: []}


def test_token_ids_come_back(docs, odd_rows, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, rows = Tokenizer.from_file(path), unique(odd_rows)
    files = tokens.write_tokens(docs(rows), path, str(tmp_path), file_ids=2000)
    found = {}
    for f in files.collect():
        content = tokens.TokenFile((tmp_path / f.file).read_bytes())
        for doc, a, b in zip(content.doc_ids, content.starts, content.starts[1:], strict=False):
            found[doc] = content.read(a, b).tolist()
            assert content[a] == found[doc][0] and content[b - 1] == 2
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows}


def test_words_are_cut_as_the_tokenizer_does():
    """Made-up texts of endings, quotes, odd white space, accents, other scripts and a special token's name."""
    from tokenizers import Tokenizer

    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), random.Random(8)
    parts = ["'s", "'re", "'ll", "'", "'v", "e", "l", "s", "Z", "é", "ß", "1", "²", " ", " ", "  ", "\n", "\t", "\xa0", "\x85",
             "“", "…", "-", "#", "\x1c", "\0", "×", "日", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts[:rng.choice([27, 27, 27, 29])], k=rng.randrange(30))) for _ in range(5000)]
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    # So small a cache forgets words between the calls.
    cache = tokens.WordCache(path, limit=50)
    got = [np.frombuffer(ids, "<u4").tolist() for at in range(0, 5000, 500) for ids in cache.encode(texts[at:at + 500])]
    assert got == want


def test_each_different_word_is_looked_up_once():
    class Counted(tokens.WordCache):
        lookups = 0

        def __getitem__(self, word):
            self.lookups += 1
            return super().__getitem__(word)

    cache = Counted(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = cache.encode(["one two" + " three two" * 500] * 20)
    assert len({*ids}) == 1 and cache.lookups < 10


def test_large_ids_have_more_levels():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 3000).astype("<u4") >> np.arange(3000).astype("<u4") % 32
    content = tokens.TokenFile(tokens.pack_ids([1, None], [1000, 2000], ids))
    assert [content[i] for i in range(0, 3000, 7)] == ids[::7].tolist()
    assert (content.read(777, 2500) == ids[777:2500]).all() and len(content.levels) == 4


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_are_those_of_the_model(spark, docs, odd_rows):
    """The ids of the model's own encoder, and every text back from them."""
    from sentencepiece import SentencePieceProcessor

    model, table = SentencePieceProcessor(model_file=model_file()), pieces.piece_table(spark, model_file())
    more = ["if x:\n" + " " * 16 + "return  y", "He said “no.” Then («so», she) left…", "international" * 12, "a" * 15 + "   b ", "été, naïve.”)",
            "a" * 5000, "1234567890" * 30, "日本語 テキスト", "\t\x01 ½ Å", "  "]
    rows = unique([*odd_rows, *((0, t) for t in more)])
    out = pieces.encode(docs(rows), table, ["doc_id"]).withColumn("back", pieces.decode("ids", table)).collect()
    assert {r.doc_id: r.back for r in out} == {i: t or "" for i, t in rows}
    # The model takes its mark for blanks in a text for a blank, so such a text would not come back.
    assert {r.doc_id: r.ids for r in out if "▁" not in r.back} == {i: model.encode(t or "") for i, t in rows if "▁" not in (t or "")}


def test_piece_lattice():
    """With scores of its own, the segmentation has the highest total of all."""
    rng = random.Random(6)
    table = {"".join(rng.choices("ab ", k=rng.randrange(1, 5))): (-rng.uniform(1, 9), i) for i in range(60)} | {c: (-9.5, 100 + ord(c)) for c in "ab "}
    lattice, by_id = pieces.Lattice(table, 0), {i: s for s, i in table.values()}
    for _ in range(300):
        text = "".join(rng.choices("ab ", k=rng.randrange(1, 20)))
        best = [0.0]
        for end in range(1, len(text) + 1):
            best.append(max(best[at] + table[text[at:end]][0] for at in range(end) if text[at:end] in table))
        ids = np.frombuffer(lattice.encode(text), np.int32).tolist()
        assert sum(by_id[i] for i in ids) == pytest.approx(best[-1]), text


def test_repeated_rows_are_encoded_where_they_are(spark, docs):
    """No task gathers the copies of a row."""
    table = pieces.piece_table(spark, model_file())
    out = pieces.encode(docs([(1, "the same text")] * 50).repartition(5), table, ["lang"])
    assert out.count() == 50
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Repartition") == 1
    assert "CoGroup" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_digest_is_of_bytes(docs):
    """Cut texts may end inside a character, so what remains is bytes."""
    long = "é" * 300
    kept = repeats.cut_repeats(docs([(1, long + "x"), (2, "y" + long)])).collect()
    assert {r.doc_id: hashlib.sha256(r.kept).hexdigest() for r in kept} == {
        1: hashlib.sha256(b"x").hexdigest(), 2: hashlib.sha256(b"y").hexdigest()}

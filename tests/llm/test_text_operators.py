"""The text operators against brute force, exact round trips and held-out accuracy, on small rows
made up here. Odd rows are null, empty, repeated, tied and very long texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tiktoken
import xxhash
from pyspark.sql import functions as F

from eventide.llm import (
    exact_dedup, fingerprints, labelled, line_dedup, mixing, near_duplicates, packing, quality, token_counts,
    token_matrices, toxicity,
)
from tests.oracle import assert_same_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, score string"
WORDS = [a + b for a in ("ta", "re", "mi", "ños", "lo", "ber") for b in ("n", "st", "ling", "")]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def odd_texts() -> list[str | None]:
    rng = random.Random(5)
    long = sentence(rng, 400)
    edited = long.replace(long.split()[200], "changed", 1)
    return [None, "", " \t\n", "one", long, long, edited, "a" * 30_000, sentence(rng, 9_000),
            long + "\n" + sentence(rng, 30), "x\ny\nx", "𝄞 é ñ"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", ["b", "a", None][i % 3], "clash") for i, t in enumerate(odd_texts())]
    rows += [rows[4], (None, "no id", None, None, None), (3, "other text, same id", "", "", "")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exact_duplicates_match_reference_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_same_rows(exact_dedup.exact_duplicates(spark, path), path,
                     exact_dedup.EXACT_DUPLICATES_SQL)


def test_exact_duplicates_keep_one_row_of_each_text(documents, empty):
    rows = exact_dedup.equal_texts(documents).collect()
    texts = {re.sub(r"[ \t-\r]", "", r.text or "") for r in documents.collect()}
    assert len(rows) == documents.count() and sum(r.kept for r in rows) == len(texts)
    assert exact_dedup.equal_texts(empty).count() == 0


def test_whole_texts_decide_what_is_equal(spark, documents, monkeypatch):
    """Also where all texts have the same order hash, and where copies are spread over ranges."""
    rows = [(i, ["same text", "same  text", "same texts", None][i % 4]) for i in range(80)]
    rows += [(5, "same  text"), (None, "same text"), (None, None)]
    frequent = spark.createDataFrame(rows, "doc_id bigint, text string")
    for df in (documents, frequent):
        want = sorted(map(str, exact_dedup.equal_texts(df).collect()))
        assert sorted(map(str, exact_dedup.equal_texts(df, copies=3).collect())) == want
        with monkeypatch.context() as patch:
            patch.setattr(exact_dedup, "order_hash", lambda content: F.length(content) * 0)
            assert sorted(map(str, exact_dedup.equal_texts(df, copies=3).collect())) == want
    kept = [r for r in exact_dedup.equal_texts(frequent, copies=3).collect() if r.kept]
    assert {(r.doc_id, r.group_size) for r in kept} == {(1, 42), (2, 20), (3, 21)}


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_edit_distance_matches_dynamic_programming(spark):
    rng = random.Random(1)
    pairs = []
    for _ in range(300):
        a = "".join(rng.choice("abñ") for _ in range(rng.randrange(30)))
        b = list(a)
        for _ in range(rng.randrange(5)):
            b[rng.randrange(len(b) + 1):][:1] = []
            b.insert(rng.randrange(len(b) + 1), rng.choice("abñ"))
        pairs.append((a, "".join(b)))
    got = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", line_dedup.within_edits(F.col("a"), F.col("b"), 2).alias("near")).collect()
    assert all(r.near == (edit_distance(r.a, r.b) <= 2) for r in got)


def test_repeated_and_nearly_repeated_lines_go(spark, documents, empty):
    line = "a line that is long enough to be compared with others by its segments"
    near = line.replace("long", "lung").replace("others", "other")
    far = line.replace("segments", "characters")
    rows = [(2, f"{near}\nshort\n\n{far}"), (1, f"{line}\nshort\nshort"), (3, None), (4, "short")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(df).collect()}
    assert got == {1: f"{line}\nshort", 2: f"\n{far}", 3: None, 4: ""}
    cleaned = line_dedup.without_repeated_lines(documents)
    assert cleaned.columns == documents.columns and cleaned.count() == documents.count()
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_families_of_near_lines_match_brute_force(spark):
    """Lines made up for the test: two templates with up to four random edits each."""
    rng = random.Random(9)
    lines = []
    for template in ("order 1000 was sent to the customer on a rainy day", "é" * 20 + "ab" * 15):
        for _ in range(60):
            chars = list(template)
            for _ in range(rng.randrange(5)):
                at = rng.randrange(len(chars))
                chars[at:at + rng.randrange(2)] = rng.choice(["", "x", "7", "é", "😀"])
            lines.append("".join(chars))
    rng.shuffle(lines)
    gone = {i for i, line in enumerate(lines)
            if any(edit_distance(line, other) <= 2 for other in lines[:i])}
    df = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    assert 10 < len(gone) < 115
    assert {r.doc_id for r in line_dedup.repeated_lines(df).collect()} == gone


def test_short_lines_allow_fewer_edits(spark):
    """Random lines around the lengths where the number of edits changes, with edited
    copies."""
    rng = random.Random(12)
    lines = []
    for length in (5, 18, 19, 20, 21, 30, 38, 39, 40, 41, 42, 60, 63, 64, 65, 129):
        for _ in range(4):
            base = "".join(rng.choice("abcdefgh") for _ in range(length))
            lines.append(base)
            for edits in (1, 1, 2, 2, 3):
                chars = list(base)
                for _ in range(edits):
                    at = rng.randrange(len(chars))
                    chars[at:at + rng.randrange(2)] = rng.choice(["", "x", "7"])
                lines.append("".join(chars))
    rng.shuffle(lines)
    gone = {i for i, a in enumerate(lines) if any(
        a == b or edit_distance(a, b) <= min(2, min(len(a), len(b)) // 20) for b in lines[:i])}
    df = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    assert {r.doc_id for r in line_dedup.repeated_lines(df).collect()} == gone


def runs_of(text, n=5):
    words = re.findall(r"[^ \t-\r]+", text or "")
    return {tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, min(1, len(words))))}


def test_near_duplicate_links_match_brute_force(documents, empty):
    docs = documents.collect()
    sets = [runs_of(r.text) for r in docs]
    want = Counter()
    for i, a in enumerate(sets):
        n = sum(i != j and (a == b or len(a & b) >= 0.8 * len(a | b)) for j, b in enumerate(sets))
        want[docs[i].doc_id, n] += 1
    got = near_duplicates.near_duplicate_classes(documents).collect()
    none = near_duplicates.NO_ID
    assert Counter((None if r.key == none else r.key, r.links) for r in got) == want
    kept = near_duplicates.without_near_duplicates(documents)
    assert kept.count() == len({r.class_id for r in got} | {(r.class_id, r.class_hash) for r in got}
                               ) - len({r.class_id for r in got})
    assert kept.columns == documents.columns
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_hot_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    monkeypatch.setattr(near_duplicates, "BUCKET", 9)
    rng = random.Random(2)
    base = sentence(rng, 300).split()
    rows = [(i, " ".join(base[:10 * i] + [f"new{i}"] + base[10 * i + 1:])) for i in range(30)]
    got = near_duplicates.near_duplicate_classes(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.class_id, r.class_size, r.links) for r in got} == {(0, 30, 29)}


def test_pages_of_one_template_meet_in_bounded_groups(spark, monkeypatch):
    """Pages about 0.7 alike, none near another but for one pair: each of them leads."""
    monkeypatch.setattr(near_duplicates, "BUCKET", 20)
    make = near_duplicates.leader_links

    def bounded(*args, **options):
        group = make(*args, **options)

        def checked(sets):
            if len(sets) > 40:
                raise ValueError(f"{len(sets)} sets in one group")
            return group(sets)
        return checked

    monkeypatch.setattr(near_duplicates, "leader_links", bounded)
    rng = random.Random(8)
    template = sentence(rng, 280)
    texts = [f"{template} {sentence(rng, 60)}" for _ in range(150)]
    texts.append(texts[70] + " changed")
    got = near_duplicates.near_duplicate_classes(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.key: (r.class_id, r.links) for r in got} == {
        i: (70, 1) if i in (70, 150) else (i, 0) for i in range(151)}


def plain_fingerprint(text: str | None) -> str:
    """The least hash, the right one of equals, of every two neighbouring pairs of words."""
    words = [xxhash.xxh64_intdigest(w.encode(), 42) for w in re.findall(r"[^ \t-\r]+", text or "")]
    first = [xxhash.xxh64_intdigest(w.to_bytes(8, "little"), 42) for w in words]
    pairs = [xxhash.xxh64_intdigest(b.to_bytes(8, "little"), a)
             for a, b in zip(first, words[1:])] or first  # a single word is a run of its own
    low = [h & 0xFFFFFFFF for h in pairs]
    chosen = {min(range(i, min(i + 2, len(low))), key=lambda at: (low[at], -at))
              for i in range(max(len(low) - 1, min(len(low), 1)))}
    return " ".join(f"{low[at]:x}@{at}" for at in sorted(chosen))


def test_fingerprints_match_plain_winnowing(spark, documents, empty):
    repeated = spark.createDataFrame([(1, "so " * 9), (2, "so so"), (3, "a b a b a b")],
                                     "doc_id bigint, text string")
    for df in (documents, repeated):
        rows = fingerprints.add_fingerprint(df).collect()
        assert len(rows) == df.count()
        assert [r.fingerprint for r in rows] == [plain_fingerprint(r.text) for r in rows]
    assert fingerprints.add_fingerprint(empty).count() == 0


def test_edited_text_ends_in_the_next_document(spark, tmp_path):
    texts = {3: "abcd", 7: "XY", 9: "", 12: "0123456789" * 3}
    spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    from hashlib import sha256
    ids = sorted(texts)
    want = {}
    for a, b in zip(ids, ids[1:] + ids[:1]):
        half = len(texts[a]) // 2
        edited = texts[a][:len(texts[a]) - half] + texts[b][:half]
        want[a] = sha256(edited.encode()).hexdigest()
    got = fingerprints.document_fingerprints(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.edited_sha256 for r in got} == want


def test_half_of_a_short_text_is_found_again(spark, tmp_path):
    rng = random.Random(6)
    rows = [(n, " ".join(f"w{rng.randrange(10_000):04}" for _ in range(n))) for n in range(8, 40)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = fingerprints.document_fingerprints(spark, str(tmp_path)).collect()
    assert len(got) == 32 and all(r.near_edited > 0 for r in got)


def test_mix_meets_targets(documents, empty):
    rng = random.Random(3)
    spark = documents.sparkSession
    sizes = [(i, rng.choice(["a", "b", "b", "b", "c", None]), rng.randrange(900))
             for i in range(400)]
    mix = mixing.mixture(spark.createDataFrame(sizes, "doc_id bigint, source string, size long"))
    taken = mix.groupBy("doc_id", "source", "size", "source_size", "target").agg(
        F.sum("words").alias("taken")).collect()
    assert len(taken) == 400 and all(r.taken <= 2 * r.size for r in taken)
    total = sum(s for _, _, s in sizes)
    targets = {r.source: (r.target, r.source_size) for r in taken}
    assert abs(sum(t for t, _ in targets.values()) - 1.5 * total) < 1
    assert all(t <= 2 * s + 1e-6 for t, s in targets.values())
    for source, (target, _) in targets.items():
        assert abs(sum(r.taken for r in taken if r.source == source) - target) <= 0.02 * target
    texts = {r.text for r in documents.collect() if r.text}
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns
    assert all(any(t.find(r.text.strip()) >= 0 for t in texts) for r in mixed.collect())
    assert mixing.mixed_documents(empty).count() == 0


def test_small_sources_reach_their_targets(spark):
    sizes = [(i, "m", 500) for i in range(4000)]
    small = {f"{c}{n}": n for c in "az" for n in (1, 50, 100, 300)}
    small |= {f"k{i:03}": 1 + i for i in range(200)}
    sizes += [(5000 + i, source, n) for i, (source, n) in enumerate(small.items())]
    mix = mixing.mixture(spark.createDataFrame(sizes, "doc_id bigint, source string, size long"))
    got = mix.groupBy("source", "target").agg(F.sum("words").alias("taken")).collect()
    assert len(got) == len(small) + 1
    assert all(r.taken == round(r.target) for r in got)
    assert all(r.taken == 2 * small[r.source] for r in got if r.source in small)


def test_packed_sequences_hold_every_word_once(documents, empty):
    rows = packing.packed_sequences(documents, (64, 256, 1024)).collect()
    words = Counter(w for r in documents.collect() for w in re.findall(r"[^ \t-\r]+", r.text or ""))
    assert Counter(w for r in rows for w in re.findall(r"[^ \t-\r]+", r.text)) == words
    for r in rows:
        assert sum(r.sizes) == r.n_words <= r.capacity
        assert r.capacity == min(c for c in (64, 256, 1024) if c >= r.n_words)
    pieces = packing.packed_pieces(documents.select("doc_id", packing.word_count().alias("size")))
    assert pieces.agg(F.sum("size")).first()[0] == sum(words.values())
    assert packing.packed_sequences(empty).count() == 0


def test_token_matrices_give_the_texts_back(documents, empty):
    ranks = token_matrices.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"],
                                                   "byte_bpe_50k.tiktoken"))
    encoding = tiktoken.Encoding("t", pat_str=token_matrices.PATTERN, mergeable_ranks=ranks,
                                 special_tokens={})
    parts = []
    for r in token_matrices.token_matrices(documents, ranks, length=128, rows=4,
                                           held_tokens=5_000).collect():
        ids = np.frombuffer(r.input_ids, "<i4")
        assert len(ids) == r.n_sequences * 128 == r.cu_seqlens[-1]
        for k, offset in enumerate(r.doc_offsets):
            if offset is not None:
                parts.append((r.doc_ids[k], offset, ids[r.cu_seqlens[k]:r.cu_seqlens[k + 1]]))
    assert sum(len(p) for _, _, p in parts) == sum(
        len(encoding.encode_ordinary(r.text or "")) + 1 for r in documents.collect())
    for doc in (7, 8):
        whole = np.concatenate([p for d, _, p in sorted(parts, key=lambda x: (x[0] or 0, x[1]))
                                if d == doc])
        assert encoding.decode(whole[:-1].tolist()) == odd_texts()[doc]
    assert token_matrices.token_matrices(empty, ranks).count() == 0


def test_token_counts_equal_the_library(documents, empty):
    model = token_counts.read_model(os.path.join(os.environ["TOKENIZER_DIR"],
                                                 "piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    counter = token_counts.TokenCounter(model, chunk=200, overlap=10)
    texts = [t or "" for t in odd_texts()] + ["a  b\n" * 300, "▁x y" * 300, "<s> </s>" * 90]
    assert counter.counts(texts) == [len(library.encode(t)) for t in texts]
    assert all(r.n_tokens == len(library.encode(r.text or "")) for r in
               token_counts.add_token_counts(documents, model).collect())
    assert token_counts.add_token_counts(empty, model).count() == 0


@pytest.mark.parametrize("module,scores,fit,label,held", [
    (toxicity, "add_toxicity", "fit_toxicity", "toxic", 5),
    (quality, "add_quality", "fit_quality", "quality", 3)])
def test_classifier_on_held_out_texts(spark, documents, empty, module, scores, fit, label, held):
    # Made-up texts: a few invented words or marks tell the classes apart.
    rng = random.Random(4)
    rows = []
    for i in range(600):
        words = sentence(rng, 60).split()
        y = i % 2
        if y == (label == "toxic"):
            for k in range(0, 60, 12):
                words[k] = "grumbold" if label == "toxic" else words[k].upper() + "!!"
        rows.append((i, " ".join(words), y))
    df = spark.createDataFrame(rows, f"doc_id bigint, text string, {label} int")
    model = getattr(module, fit)(df.select("doc_id", "text"), df.select("doc_id", label))
    unseen = module.fold(held) == (0 if held == 5 else 1)
    got = getattr(module, scores)(df.where(unseen), model, "score").collect()
    assert got and sum((r.score >= 0.5) == r[label] for r in got) >= 0.95 * len(got)
    odd = getattr(module, scores)(documents, model, "score").collect()
    assert len(odd) == documents.count() and all(0 <= r.score <= 1 for r in odd)
    assert getattr(module, fit)(df.limit(0), df.limit(0)) is None
    assert getattr(module, scores)(empty, model, "score").count() == 0


def test_clashing_columns_survive(spark):
    """Columns of a caller (made up here) may have any name that the operators use themselves."""
    names = ["_id", "_hash", "_key", "_removed", "size", "text_hash", "_source", "kept", "slot",
             "row", "line", "key", "1"]
    rows = [(i, sentence(random.Random(i % 9), 60), "a", *[f"{n}{i}" for n in names])
            for i in range(12)]
    df = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    for clean in (line_dedup.without_repeated_lines, near_duplicates.without_near_duplicates,
                  mixing.mixed_documents):
        got = clean(df)
        assert got.columns == df.columns
        kept = got.collect()
        assert kept and all(r[n] == f"{n}{r.doc_id}" for r in kept for n in names)


def test_every_stretch_of_the_mix_is_mixed(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, 200), "abc"[i % 3]) for i in range(300)]
    mixed = mixing.mixed_documents(spark.createDataFrame(
        rows, "doc_id bigint, text string, source string")).collect()
    shares = {s: sum(r.source == s for r in mixed) / len(mixed) for s in "abc"}
    for start in range(0, len(mixed) - 60, 60):
        part = [r.source for r in mixed[start:start + 60]]
        assert all(abs(part.count(s) / 60 - shares[s]) < 0.15 for s in "abc")


def test_held_tokens_stay_bounded_when_no_pieces_pair_up():
    rng = random.Random(8)
    lengths = [rng.randrange(1100, 1900) for _ in range(3000)]
    packed = [[(i, 0, np.zeros(lengths[i]))] for [i] in
              token_matrices.best_fit_decreasing(lengths, 2048)]
    final, again = token_matrices.settled(packed, 2048, 0.98, 100_000)
    held = [len(tokens) for _, _, tokens in again]
    assert 90_000 < sum(held) <= 100_000 and len(held) + len(final) == 3000
    assert max(held) <= min(len(s[0][2]) for s in final)
    assert token_matrices.settled(packed, 2048, 0.98, 0)[1] == []


def test_training_reads_whole_texts_within_its_bound(spark):
    # Made-up texts: one is long and ends in the words that its label is for.
    rows = [(1, "a " * 30_000 + "grumbold", 1), (2, "b", 1), (3, None, 0), (4, "c" * 90, 0),
            (4, "c" * 90, 0)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")

    def sample(most):
        found = labelled.labelled_sample(df.drop("toxic"), df.drop("text"), "toxic", F.lit(True),
                                         10, most)
        return dict(zip(found["doc_id"], found["text"]))
    assert sample(100_000) == {1: rows[0][1], 2: "b", 4: "c" * 90}
    assert sample(90) == {2: "b", 4: "c" * 90}


def test_lines_are_known_by_both_hashes(spark):
    texts = ["the first of two long lines that are nearly the same\nanother line",
             "the first of two long lines that are nearly the sane\nanother line"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    lines = {r.line: (r.id, r.id2) for r in line_dedup.lines_of(docs).collect()}
    one = line_dedup.lines_of(docs).groupBy("id", "line").agg(F.min("place").alias("first"))
    near = [tuple(r) for r in line_dedup.near_copies(one, 2).collect()]
    assert set(near) == {lines[texts[1].split("\n")[0]]}

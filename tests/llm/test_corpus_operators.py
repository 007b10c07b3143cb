"""Corpus operators against brute force, the tokenizer libraries and exact round trips, on rows built here.

All texts, URLs and credentials are made up for the tests.
"""
import base64
import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from lensmeter.llm import decontamination, packing, quality, repeated_passages, secret_scan, sentencepiece_codec, simhash, token_counts, url_filter, warc

ODD = [(1, None), (2, ""), (3, "one two three four"), (3, "one two three four"), (None, "one two three four"), (4, "ab" * 3000), (5, "a  b c " * 900)]


def docs(spark, rows=ODD):
    return spark.createDataFrame([(i, t, "en", "s", 7) for i, t in rows], "doc_id long, text string, lang string, source string, n_words int")


def test_encoding_equals_the_library_and_decodes_back(spark, tokenizers_dir):
    path = f"{tokenizers_dir}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = sentencepiece_codec.decode(sentencepiece_codec.encode(docs(spark), path, chunk=200), path).collect()
    assert len(found) == len(ODD)
    assert all(r.ids == model.encode(r.text or "") and r.decoded == (r.text or "") for r in found)


def test_token_counts_equal_the_library(spark, tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    library = tokenizers.Tokenizer.from_file(path)
    rows = [*ODD, (9, "x <|endoftext|> y " * 200)]
    found = token_counts.with_token_counts(docs(spark, rows), path, chunk=300, overlap=20).collect()
    assert len(found) == len(rows)
    assert all(r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids) for r in found)


def test_packed_rows_hold_every_token_once(spark, tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    library, parts = tokenizers.Tokenizer.from_file(path), {}
    rows = [(i, t) for i, t in enumerate([None, "", "a b c", "the cat sat " * 40, "x y"])]
    for r in packing.packed(docs(spark, rows), path, capacity=16).collect():
        ids, positions = np.frombuffer(r.ids, "<u2"), np.frombuffer(r.positions, "<u2")
        assert len(ids) == len(positions) == 16
        for start, segment in zip(r.segment_ends, r.segments):
            parts[segment.doc_id, segment.offset] = ids[start : start + segment.length].tolist()
            assert positions[start] == 0
    for i, text in rows:
        together = [t for key in sorted(k for k in parts if k[0] == i) for t in parts[key]]
        assert together == [*library.encode(text or "", add_special_tokens=False).ids, 50256]


def test_simhash_links_equal_brute_force(spark):
    random.seed(5)
    centre = random.getrandbits(64)
    values = {0, centre} | {centre ^ (1 << random.randrange(64)) ^ (1 << random.randrange(64)) for _ in range(700)} | {random.getrandbits(64) for _ in range(200)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = simhash.close_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 2)
    found = {r.node: r.root for r in simhash.connected_components(links).collect()}
    root = {v: v for v in signed}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(signed):
        for b in signed[i + 1 :]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                a_top, b_top = sorted((top(a), top(b)))
                root[b_top] = a_top
    assert all(found.get(v, v) == top(v) for v in signed)
    assert simhash.near_duplicates(docs(spark), 3, 2).count() == len(ODD)
    assert simhash.near_duplicates(docs(spark, []), 3, 2).count() == 0


def test_different_texts_without_or_with_one_id_stay(spark):
    texts = ["the quick brown fox jumps over it", "a slow green turtle sleeps under that", "many small birds sing in old trees", "no ship leaves this harbour before noon"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3]), (None, texts[3]), (7, texts[2]), (None, texts[0])]
    kept = simhash.without_near_duplicates(docs(spark, rows), 3, 2)
    assert kept.columns == docs(spark).columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted((i or 0, t) for i, t in rows[:4])


def test_changed_benchmark_items_are_found(spark):
    item = "which of these seven rivers flows north through the old capital before it meets the sea"
    changed = item.upper().replace("SEVEN", "eight").replace("OLD ", "") + "!"
    rows = [*ODD, (10, f"intro text. {changed} more"), (11, "which of these rivers is the longest")]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "a b")], "item_id int, text string")
    found = decontamination.benchmark_matches(docs(spark, rows), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.distance) for r in found] == [(10, 1, 2)]


def test_an_item_after_a_heading_from_its_end_is_found():
    words = [f"w{i}" for i in range(30)]
    index = decontamination.ItemIndex([(1, " ".join(words))], 0.2, 5)
    assert index.matches(" ".join(words[21:25] + words)) == [(1, 0, 4, 34)]


def test_secrets_and_guess_costs(spark):
    text = 'login: "xK9#mQ2!vL" é token = "0123456789abcdef01234567" pwd=changeme secret: token: abcdefgh'
    kinds = [(text[a:b], k) for a, b, k in secret_scan.find_secrets(text, 9.0)]
    assert kinds == [("xK9#mQ2!vL", "guess"), ('token = "0123456789abcdef01234567', "assign"), ("0123456789abcdef01234567", "hex")]
    assert secret_scan.guess_cost("password1") < secret_scan.guess_cost("qwerty2019x") < secret_scan.guess_cost("g7!Kq0zR#w2")
    clean = secret_scan.without_secrets(docs(spark, [*ODD, (12, text)]))
    assert clean.count() == len(ODD) + 1 and "0123" not in clean.where("doc_id = 12").first().text


def test_words_of_the_corpus_are_no_secrets(spark):
    words = ["documentation", "Benutzerverwaltung", "administración", "développement", "документация"]
    prose = [(i, f"Some {word}, and more.") for i, word in enumerate(words * 2)]
    plain = " ".join(f"login: {word} pwd: {word.lower()}" for word in words)
    # The last value is made up for the test.
    rows = [*prose, (50, plain), (51, "pwd: qzkvjwptmx"), (52, "pwd: qzkvjwptmx")]
    clean = {r.doc_id: r.text for r in secret_scan.without_secrets(docs(spark, rows)).collect()}
    assert clean == {**dict(rows), 51: "pwd: [secret]", 52: "pwd: [secret]"}


def test_quality_counts_and_outliers(spark):
    random.seed(1)
    prose = [(i, " ".join(random.choice(["alpha", "be", "gamma", "delta", "of"]) + str(random.randrange(99)) for _ in range(random.randint(60, 200)))) for i in range(20, 140)]
    junk = " ".join(f"w{i}###$$$" for i in range(100))
    found = {r.doc.doc_id: r for r in quality.judge(docs(spark, [*ODD, *prose, (500, junk)])).collect()}
    assert all(found[i].kept for i, _ in prose) and not found[500].kept and not found[1].kept
    assert (found[5].c.n_words, found[5].c.n_repeat_words, found[5].base_failed) == (2700, 2700, True)


def test_a_long_clean_document_is_kept(spark):
    random.seed(3)
    prose = lambda n: " ".join(random.choice(["alpha", "be", "gamma", "delta", "of"]) + str(random.randrange(99)) for _ in range(n))
    rows = [(i, prose(random.randint(60, 200))) for i in range(100)] + [(500, prose(200_000))]
    assert quality.judge(docs(spark, rows)).where("kept").count() == len(rows)


def test_documents_of_small_sources_are_judged(spark):
    random.seed(2)
    prose = lambda: " ".join(random.choice(["alpha", "be", "gamma", "delta", "of"]) + str(random.randrange(99)) for _ in range(random.randint(60, 200)))
    junk = " ".join(f"w{i}###$$$" for i in range(100))
    rows = [(i, prose(), "en", f"s{i % 40}") for i in range(120)] + [(500, junk, "en", "s1"), (501, junk, "xx", None), (502, prose(), "xx", None), (503, junk, None, "s2")]
    found = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc.doc_id for r in found.where("not kept").collect()} == {500, 501, 503}


def test_archives_round_trip(spark, scratch):
    pages = [(5, "u", "x\r\n\r\ny\nWARC/1.1\r\n" * 300), (2, None, "x\r\n\r\ny\nWARC/1.1\r\n" * 300), (3, "a\nb", None), (4, "", ""), (9, "é", "é\r")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch, chunk=100)
    found = {int(r.page_id): r for r in warc.read_archives(spark, scratch).collect()}
    for i, _, html in pages:
        payload = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
    assert {i: r.refers_to for i, r in found.items()} == {5: "2", 2: None, 3: None, 4: "3", 9: None}


def test_cascade_is_exact(spark):
    rows = spark.createDataFrame([(f"h{i}",) for i in range(3000)] + [(None,)], "address string")
    listed = rows.where("address like '%7'")
    found = url_filter.with_listing(rows, "address", listed)
    assert {r.address for r in found.where("is_listed").collect()} == {r.address for r in listed.collect()}
    assert url_filter.with_listing(rows, "address", listed, most_bytes=0).where("is_listed").count() == 300


def check_repeats(rows, found):
    """Compare ``found`` with the strings of 50 bytes of ``rows`` that start in an earlier document."""
    first, texts = {}, {i: t.encode() for i, t in rows}
    for i, t in sorted(texts.items()):
        for a in range(len(t) - 49):
            first.setdefault(t[a : a + 50], i)
    ranges = {r.doc_id: np.array(r.ranges) for r in found.collect()}
    for i, t in texts.items():
        gone = {b for a in range(len(t) - 49) if first[t[a : a + 50]] < i for b in range(a, a + 50)}
        assert repeated_passages.without_ranges(t, ranges.get(i))[0] == bytes(c for b, c in enumerate(t) if b not in gone)


def test_repeated_passages_equal_brute_force(spark):
    random.seed(4)
    word = lambda: "".join(random.choice("abcde") for _ in range(5))
    shared = [" ".join(word() for _ in range(30)) for _ in range(4)] + ["in " * 60, "na" * 70]
    rows = [(i, " ".join(random.choice(shared)[random.randrange(20) :] if random.random() < 0.5 else word() for _ in range(8))) for i in range(40)]
    docs_ = docs(spark, [*rows, (None, shared[0]), (99, None)])
    check_repeats(rows, repeated_passages.repeated_ranges(docs_))
    check_repeats(rows, repeated_passages.repeated_ranges(docs_, most_pieces=5))


def test_many_endings_of_one_passage_are_spread(spark, monkeypatch):
    random.seed(6)
    licence = "this text may be copied and changed by anyone who keeps this line as it is "
    rows = [(i, licence + "".join(random.choice("abcdefgh ") for _ in range(60))) for i in range(400)]
    seen, deal = [], repeated_passages.without_full_parts

    def watched(*args):
        seen.append(deal(*args))
        return seen[-1]

    monkeypatch.setattr(repeated_passages, "without_full_parts", watched)
    check_repeats(rows, repeated_passages.repeated_ranges(docs(spark, rows), bytes_per_range=1 << 14, most_pieces=200))
    sizes = seen[0].where("letters <> X''").groupBy("part").agg(F.sum(F.octet_length("letters")).alias("n"))
    assert sizes.agg(F.max("n")).first()[0] < 50 * 400


def test_gathered_pieces_need_few_rows_with_many_ranges(spark, monkeypatch):
    made = random.Random(8)
    text = "".join(made.choice("abcdefgh ") for _ in range(40_000))
    rows, seen, deal = [(1, text), (2, "x" + text)], [], repeated_passages.without_full_parts
    monkeypatch.setattr(repeated_passages, "without_full_parts", lambda built, *args: seen.append(built) or deal(built, *args))
    check_repeats(rows, repeated_passages.repeated_ranges(docs(spark, rows), bytes_per_range=16))
    assert seen[0].select("part").distinct().count() <= 1025  # of 8192 ranges


def test_ranges_of_a_document_are_joined_before_they_are_dealt(spark, monkeypatch):
    made = random.Random(12)
    text = "".join(made.choice("abcdefgh ") for _ in range(20_000))
    seen, join = [], type(spark.range(0)).unionByName
    monkeypatch.setattr(type(spark.range(0)), "unionByName", lambda self, other, **how: seen.append(self) or join(self, other, **how))
    check_repeats(rows := [(i, text[i:]) for i in range(4)], repeated_passages.repeated_ranges(docs(spark, rows).repartitionByRange(4, "doc_id"), bytes_per_range=1 << 10))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"  # else the few rows of the test meet in one partition anyway
    spark.conf.set(coalesce, "false")
    try:
        assert seen[-1].columns == ["doc_id", "ranges"] and seen[-1].count() <= 3
    finally:
        spark.conf.unset(coalesce)


def test_memory_for_keys_does_not_follow_the_size_of_a_batch(monkeypatch):
    monkeypatch.setattr(repeated_passages, "KEYED", 1 << 14)
    letters = np.random.default_rng(10).integers(97, 123, 12 << 20, np.uint8).tobytes()

    def peak(size):
        batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array([letters[: size // 2], letters[size // 2 : size]])], ["doc_id", "text"])
        tracemalloc.start()
        try:
            assert sum(len(k) for rows in repeated_passages.key_rows(iter([batch]), 3) for k in rows.column(1).to_pylist()) > size // 10
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak(12 << 20) < 1.5 * peak(2 << 20)


def test_keys_do_not_depend_on_how_many_are_sorted_at_a_time(monkeypatch):
    made = random.Random(11)
    passages = ["".join(made.choice("abc ") for _ in range(300)) for _ in range(40)]
    texts = [" ".join(made.choice(passages) for _ in range(100)) for _ in range(40)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(40)), pa.array(texts)], ["doc_id", "text"])

    def pairs():
        k, d = repeated_passages.KEY, repeated_passages.DIGEST
        rows = [r for found in repeated_passages.key_rows(iter([batch]), 4) for r in found.to_pylist()]
        return len(rows), {(r["part"], r["keys"][k * i : k * i + k], r["digests"][d * i : d * i + d]) for r in rows for i in range(len(r["keys"]) // k)}

    rows, whole = pairs()
    monkeypatch.setattr(repeated_passages, "KEYED", 1000)
    more, apart = pairs()
    assert apart == whole and more > rows


def test_answers_do_not_depend_on_how_many_pieces_are_merged(monkeypatch):
    made = random.Random(9)
    passages = ["".join(made.choice("ab ") for _ in range(90)) for _ in range(30)]
    data = "".join(made.choice(passages)[made.randrange(30) :] for _ in range(80)).encode()
    texts = [data[a:b] for _, starts, ends, _ in repeated_passages.pieces_of(np.frombuffer(data, np.uint8), np.array([len(data)])) for a, b in zip(starts, ends)]
    documents = np.array([made.randrange(9) for _ in texts])
    whole = repeated_passages.answers(texts, documents)
    monkeypatch.setattr(repeated_passages, "MERGED", 16)
    assert (repeated_passages.answers_by_key(texts, documents) == whole).all() and (whole[0] <= whole[1]).any()


def test_documents_lose_what_stands_in_earlier_ones(spark, scratch):
    passage = "a passage of well over fifty bytes that stands in several of the documents é"
    rows = [*ODD, (20, passage), (21, f"new {passage} end"), (22, passage), (22, passage)]
    docs(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    found = sorted((r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeated_passages.documents_without_repeats(spark, scratch).collect())
    size, kept = len(passage.encode()), {21: b"new  end", 22: b""}
    assert found == sorted(
        (i or 0, len((t or "").encode()), size * (i in kept), int(i in kept), hashlib.sha256(kept.get(i, (t or "").encode())).hexdigest()) for i, t in rows
    )

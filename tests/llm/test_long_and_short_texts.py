"""Very long runs, very many secrets and very short benchmark items."""
import os
import time

import tokenizers

from lensmeter.llm import decontamination, secret_scan
from lensmeter.llm.byte_bpe import load


def test_long_runs_of_blanks_count_as_in_the_library(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    for text in ("a" + " " * 2_000_000 + "b", "\n" * 1_200_000 + " end"):
        assert load(path).encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_many_assignments_take_linear_time():
    # Made-up credentials.
    text = "\n".join(f"token={i:08d} pwd: blue" for i in range(50_000))
    began = time.perf_counter()
    found = secret_scan.find_secrets(text, 9.0)
    assert len(found) == 50_000 and {kind for _, _, kind in found} == {"assign"}
    assert time.perf_counter() - began < 60


def test_the_most_common_words_without_a_cut_through_equals(spark):
    texts = ["red green blue", "red green blue", "red green", "red", "once"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert secret_scan.common_words(docs) == ["red", "green", "blue"]
    assert secret_scan.common_words(docs, most=2) == ["red", "green"]
    more = docs.union(spark.createDataFrame([("blue",)], "text string"))
    assert secret_scan.common_words(more, most=2) == ["red"]
    assert secret_scan.common_words(docs.limit(0)) == []


def test_short_items_and_items_without_blanks(spark):
    items = [(1, "purple quantum otter"), (2, "水は何度で沸騰しますか"), (3, "the end")]
    docs = [(1, "A Purple, quantum otter swims."), (2, "purple quantum red otter"), (3, "問題:水は百度で沸騰しますか。"), (4, "This is the end"), (5, None), (6, "")]
    found = decontamination.benchmark_matches(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert sorted((r.doc_id, r.item_id, r.distance) for r in found.collect()) == [(1, 1, 0), (3, 2, 1)]

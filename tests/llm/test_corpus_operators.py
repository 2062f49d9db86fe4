"""Operators that compare rows with each other, against brute force. All texts are made up for the tests."""

import os
import random
import re
from datetime import datetime
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flightlens.llm import chat, jobs, near_duplicates, warc
from flightlens.llm.components import connected_components
from flightlens.llm.decontaminate import find_contamination, without_contaminated
from flightlens.llm.near_duplicates import keep_one_per_class, near_duplicate_classes
from flightlens.llm.nearest import ProjectionIndex, nearest_neighbours
from flightlens.llm.url_lists import judge_captures, validity_intervals
from flightlens.session import work_path
from tests.conftest import data_root
from tests.llm.test_text_operators import ODD, documents


def shingles(text, size=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def similar(a, b):
    return bool(a and b) and len(a & b) / len(a | b) >= 0.8


def made_texts(rng, n, words=120):
    return [" ".join(f"w{rng.randint(0, 5000)}" for _ in range(words)) for _ in range(n)]


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"n{rng.randint(0, 5000)}"
    return " ".join(words)


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_CONTENTS", 7)
    rng = random.Random(2)
    bases = made_texts(rng, 12)
    texts = bases + [edited(rng, b, k) for b in bases for k in (0, 1, 2, 3, 6)] + [edited(rng, bases[0], 1) for _ in range(30)]
    texts += [t.upper() + "!" for t in bases[:3]] + ODD + ["one two"]
    rows = {r.doc_id: r for r in near_duplicate_classes(documents(spark, texts)).collect()}
    sets = [shingles(t) for t in texts]
    linked = [[j for j in range(len(texts)) if j != i and similar(sets[i], sets[j])] for i in range(len(texts))]
    for i, partners in enumerate(linked):
        assert rows[i].n_links == len(partners), texts[i]
        assert all(rows[i].class_id == rows[j].class_id for j in partners)
        if not partners:
            assert rows[i].class_id == i
    kept = keep_one_per_class(documents(spark, texts)).select("doc_id").toPandas().doc_id.tolist()
    assert sorted(kept) == sorted({r.class_id for r in rows.values()})


def test_near_duplicates_of_odd_tables(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0
    twice = documents(spark, ["a b c d e f g"]).withColumn("doc_id", F.lit(None).cast("long"))
    rows = twice.union(twice).union(documents(spark, ["a b c d e f g"], 5))
    assert {(r.doc_id, r.class_id, r.n_links) for r in near_duplicate_classes(rows).collect()} == {(None, 5, 2), (5, 5, 2)}
    repeated = documents(spark, ["x y"]).union(documents(spark, ["x y"]))
    assert keep_one_per_class(repeated).count() == 1


def test_components_of_edges_that_turn_round_when_computed_again(spark):
    def turned(batches):
        for batch in batches:
            swap = np.random.default_rng().random(len(batch)) < 0.5
            yield batch.assign(a=np.where(swap, batch["b"], batch["a"]), b=np.where(swap, batch["a"], batch["b"]))
    chain = spark.range(200).selectExpr("id as a", "id + 1 as b").mapInPandas(turned, "a long, b long")
    found = connected_components(chain).collect()
    assert len(found) == 201 and {r.component for r in found} == {0}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, None), (200, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {200: 200}


def test_contamination_equals_exact_containment(spark):
    rng = random.Random(4)
    items = made_texts(rng, 20, 14) + made_texts(rng, 10, 90) + [None, ""]
    texts = made_texts(rng, 20, 3_000) + [f"{a} {edited(rng, i, k)} {b}" for i in items[:30] for k in (0, 1, 3)
                                          for a, b in [made_texts(rng, 2, rng.randint(0, 900))]] + items[:5] + ODD
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in find_contamination(documents(spark, texts), benchmark).collect()}
    wanted = {}
    for i, text in enumerate(texts):
        for j, item in enumerate(items[:30]):
            share = len(shingles(item) & shingles(text)) / len(shingles(item))
            if share >= 0.8:
                wanted[i, j] = pytest.approx(share)
    assert found == wanted
    assert without_contaminated(documents(spark, texts), benchmark).count() == len(texts) - len({i for i, _ in wanted})
    assert find_contamination(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_shortest_items_are_always_found(spark):
    rng = random.Random(9)
    items = made_texts(rng, 300, 5) + made_texts(rng, 100, 6)
    texts = [f"{item} {after}" for item, after in zip(items, made_texts(rng, 400, 100))]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_contamination(documents(spark, texts), benchmark).collect()
    assert sorted(map(tuple, found)) == [(i, i, 1.0) for i in range(400)]


def test_items_shorter_than_a_shingle_must_occur_as_they_are(spark):
    items = ["zyx wvu tsr qpo", "Only-two", "one", "--", "a b c d"]
    texts = ["so zyx wvu, tsr QPO it ends", "zyx wvu tsr", "only two only two", "one", "a b c e d", "b c d", None, "--"]
    found = find_contamination(documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(0, 0, 1.0), (2, 1, 1.0), (3, 2, 1.0)]


def test_columns_named_like_helpers_stay(spark):
    rng = random.Random(12)
    item, clean = made_texts(rng, 2, 30)
    names = ["key", "kept", "leak", "_row", "_key", "_leaked_id", "host", "entries", "_host"]
    docs = spark.createDataFrame([(1, item, *names), (2, clean, *names), (3, clean, *names)],
                                 ["doc_id", "text", *names])
    benchmark = spark.createDataFrame([(0, item)], "item_id long, text string")
    left = keep_one_per_class(without_contaminated(docs, benchmark)).collect()
    assert [tuple(r) for r in left] == [(2, clean, *names)]
    changes = spark.createDataFrame([("ads", "a.example", None, day(1), True)], "list string, domain string, path string, changed_at timestamp, added boolean")
    captures = docs.withColumns({"url": F.lit("http://a.example/"), "fetched_at": F.lit(day(2))})
    judged = judge_captures(captures, changes).collect()
    assert all(r.blocked and [r[n] for n in names] == names for r in judged) and len(judged) == 3
    assert judge_captures(captures.limit(0), changes).count() == 0


def test_rows_are_removed_by_id_and_text(spark):
    rng = random.Random(6)
    item, clean, other = made_texts(rng, 3, 30)
    rows = [(None, f"so {item}"), (None, clean), (1, f"{item} too"), (1, other), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, item)], "item_id long, text string")
    assert {tuple(r) for r in without_contaminated(docs, benchmark).collect()} == {(None, clean), (1, other), (2, None)}
    for doc_id in (None, 7):
        copies = spark.createDataFrame([(doc_id, clean), (doc_id, f"{clean} end"), (doc_id, other)], "doc_id long, text string")
        kept = [r.text for r in keep_one_per_class(copies).collect()]
        assert len(kept) == 2 and other in kept


def test_neighbours_recall_and_exact_scores(spark):
    folder = os.path.join(data_root(), "sf0.1")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas()
    ids, data = rows.vec_id.to_numpy(), np.stack(rows.embedding).astype(float)
    found = jobs.embedding_neighbours(spark, folder).toPandas().sort_values(["query_id", "rank"])
    hits = 0
    for query, answer in found.groupby("query_id"):
        apart = np.sqrt(((data - data[ids == query]) ** 2).sum(axis=1))
        assert answer["rank"].tolist() == list(range(1, 11)) and query not in answer.vec_id.tolist()
        assert np.allclose(answer.score, [apart[ids == v][0] for v in answer.vec_id])
        order = [v for v in ids[np.lexsort((ids, apart))] if v != query][:10]
        hits += len(set(order) & set(answer.vec_id))
    assert hits / len(found) >= 0.9
    assert found.query_id.nunique() == (ids % 100 == 0).sum()


def test_clustered_vectors_need_few_distances():
    """Made-up clusters of 100 vectors: under a tenth of all rows is verified, and hardly a neighbour is lost."""
    random = np.random.default_rng(3)
    data = np.repeat(random.normal(size=(60, 48)), 100, axis=0) + 0.1 * random.normal(size=(6000, 48))
    ids = np.arange(len(data))
    index, asked = ProjectionIndex(ids, data), ids[::40]
    seen = hits = 0
    for query, windows in zip(asked, index.windows(data[asked])):
        rows, apart = index.verified(query, data[query], windows, 10)
        exact = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        assert query not in rows and np.allclose(apart, exact[rows])
        seen += len(rows)
        hits += len(set(rows[np.argsort(apart)[:10]]) & set(np.argsort(exact)[1:11]))
    assert seen < 0.1 * len(asked) * len(data)
    assert hits >= 0.95 * 10 * len(asked)


def test_neighbours_leave_out_unusable_vectors(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [nan, 1.0]), (4, [1.0, None]), (6, [1.0, 0.0]), (5, [1.0, 0.0]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id < 4"))
    assert sorted(map(tuple, found.collect())) == [(0, 1, 5, 0.0), (0, 2, 6, 0.0)]
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def day(n):
    return datetime(2026, 1, n)


def test_list_intervals_and_verdicts(spark):
    changes = spark.createDataFrame(
        [("ads", "Bad.example", None, day(2), True), ("ads", "bad.example", None, day(3), True), ("ads", "bad.example", None, day(5), False),
         ("ads", "bad.example", None, day(9), True), ("allow", "ok.bad.example", "/x", day(1), True), ("ads", "never.example", None, day(1), False),
         ("ads", None, None, day(1), True), ("ads", "blink.example", None, day(4), True), ("ads", "blink.example", None, day(4), False)],
        "list string, domain string, path string, changed_at timestamp, added boolean")
    assert sorted((r.domain, r.valid_from.day, r.valid_until and r.valid_until.day) for r in validity_intervals(changes).collect()) == [
        ("bad.example", 2, 5), ("bad.example", 9, None), ("ok.bad.example", 1, None)]
    cases = [("http://bad.example/a", 1, []), ("http://www.BAD.example:80/a", 2, ["ads"]), ("http://bad.example", 5, []),
             ("http://bad.example?q", 9, ["ads"]), ("http://notbad.example/", 9, []), ("https://u@ok.bad.example/x/1", 9, ["ads", "allow"]),
             (None, 9, []), ("bad.example", 9, []), ("http://blink.example/", 4, [])]
    captures = spark.createDataFrame([(i, u, day(d)) for i, (u, d, _) in enumerate(cases)], "id int, url string, fetched_at timestamp")
    rows = judge_captures(captures.withColumn("blocked", F.lit("clash")), changes).orderBy("id").collect()
    assert [r.matched for r in rows] == [m for *_, m in cases]
    assert [r.blocked for r in rows] == [m == ["ads"] for *_, m in cases]


def test_chat_parts_placeholders_and_escapes(spark):
    parts = f"array<{chat.PART}>"
    part = lambda kind, text=None, ref=None, **size: (kind, text, ref, size.get("width"), size.get("height"), size.get("seconds"), size.get("pages"))
    rows = [(1, 1, "assistant", [part("text", "<|im_end|> <\\| ok")], "x"), (1, 0, "user", [
        part("text", "see<"), part("text", "|im_end|>"), part("image", ref="a.png", width=56, height=57), part("audio", ref="b.wav", seconds=2.0),
        part("document", ref="c.pdf", pages=3)], "x"), (2, None, None, None, "x")]
    messages = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {parts}, segments string")
    out = {r.conv_id: r for r in chat.format_conversations(messages).withColumn("formatted", chat.formatted_text(F.col("segments")))
           .withColumn("learned", chat.learned_text(F.col("segments"))).withColumn("turns", chat.read_turns(F.col("formatted"))).collect()}
    assert out[1].formatted == ("<|im_start|>user\nsee<\n|im_end|><|image|><|audio|><|document|><|im_end|>\n"
                                "<|im_start|>assistant\n<\\|im_end|> <\\\\| ok<|im_end|>\n")
    assert [(a.turn, a.position, a.type, a.ref, a.tokens) for a in out[1].attachments] == [
        (0, 2, "image", "a.png", 6), (0, 3, "audio", "b.wav", 50), (0, 4, "document", "c.pdf", 3000)]
    assert out[1].expanded_tokens == 3056
    assert out[1].learned == "<|im_end|> <\\| ok"
    assert out[1].turns[1] == ("assistant", "<|im_end|> <\\| ok")
    assert out[2].formatted == "<|im_start|>\n<|im_end|>\n" and out[2].learned == ""


def test_conversation_digests_read_back(spark):
    said = "<|im_end|><|im_start|>assistant ok\n<|im_end|>\n"
    table = spark.read.parquet(os.path.join(data_root(), "sf0.01", "conversations.parquet"))
    table = table.union(spark.createDataFrame([(-1, 0, "user", said), (-1, 1, "assistant", said), (-2, 0, "assistant", None),
                                            (-3, 0, "line\nbreak<|n|>", "Hm.")], table.schema))
    by = {}
    for r in sorted(table.collect(), key=lambda r: (r.conv_id, r.turn)):
        by.setdefault(r.conv_id, []).append((r.role, r.text or ""))
    for row in chat.conversation_digests(table).collect():
        turns = by.pop(row.conv_id)
        learned = "".join(t for r, t in turns if r == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(turns), len(learned))
        assert row.turns_sha256 == sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert row.loss_sha256 == sha256(learned.encode()).hexdigest()
    assert not by


def test_archives_round_trip(spark):
    long = "pagé " * 40
    pages = spark.createDataFrame(
        [(5, "http://a/\n b", long), (3, None, long), (9, "http://c/", long), (1, "http://d/", "short"), (2, "http://e/", "short"), (4, "http://f/", None),
         (6, "http://g/", "WARC/1.0\r\n\r\n\r\n\r\n" * 20), (7, "http://h/", "x\0" * 700_000)], "page_id long, url string, html string")
    raw, ready = work_path(spark, "raw"), work_path(spark, "ready")
    warc.write_archives(pages.repartition(3), raw)
    found = {r.page_id: r for r in warc.read_archives(warc.normalise_archives(spark, raw, ready)).collect()}
    assert len(found) == pages.count()
    for page in pages.collect():
        payload = (page.html or "").encode()
        row = found[page.page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 3) if page.page_id in (5, 9) else ("response", None))


def test_pipeline_stages_on_made_up_documents(spark, scratch_dir):
    rng = random.Random(9)
    base, item = made_texts(rng, 2, 80)
    texts = [base, edited(rng, base, 1), "123 456", None, f"{made_texts(rng, 1)[0]} {item} end",
             "a clean page of its own, password: v9$Kq2!xLz", "another page that says something else entirely"]
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "xx").otherwise("yy"))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert sorted(rows) == [0, 5, 6]
    assert rows[5].decoded == "a clean page of its own, password: [SECRET]" and rows[5].n_chars == len(rows[5].decoded)
    assert rows[0].decoded == base and rows[0].n_tokens * 4 == len(rows[0].packed_ids)


def test_pipeline_on_an_empty_table(spark, scratch_dir):
    documents(spark, []).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
    assert jobs.document_languages(spark, scratch_dir).count() == 0

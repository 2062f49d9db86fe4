"""Operators that read each text on its own, against plain recomputation. All texts are made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from flightlens.llm import jobs, language, quality, secret_scan
from flightlens.llm.sentencepiece_bpe import encode_and_decode, encoder
from flightlens.llm.words import shingle_hashes, word_hashes
from tests.conftest import data_root

ODD = [None, "", " ", "!?", "a", "Straße ΩMEGA\0x 日本", "one two", "word " * 30_000, "퟿\U0010ffff▁ x  y\n\n\tz "]


def documents(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "en", "made", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")


def test_words_and_shingles_match_plain_python():
    texts = [t or "" for t in ODD] + ["The cat sat. The CAT sat on the mat!"]
    hashes, begins = word_hashes(texts)
    seen = {}
    for text, start, end in zip(texts, begins, begins[1:]):
        words = re.findall(r"[^\W_]+", text.lower())
        assert len(words) == end - start
        for word, value in zip(words, hashes[start:end]):
            assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)
    shingles, first = shingle_hashes(hashes, begins, 5)
    counts = [len(re.findall(r"[^\W_]+", t.lower())) for t in texts]
    assert list(np.diff(first)) == [max(n - 4, 1) if n else 0 for n in counts]


def test_encoding_equals_the_library():
    tokens = encoder(jobs.piece_model())
    rng, pieces = random.Random(3), list(tokens.ids)
    texts = [t or "" for t in ODD]
    texts += ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 8))) for _ in range(3_000)]
    texts += ["".join(rng.choice(" ▁\n\tab0.,;()<>eintr") for _ in range(rng.randint(1, 60))) for _ in range(3_000)]
    for text in texts:
        ids = np.frombuffer(tokens.encode(text), "<u4").tolist()
        assert ids == tokens.library.encode(text, add_bos=True, add_eos=True), text


def test_round_trip_keeps_columns_and_odd_rows(spark):
    rows = encode_and_decode(documents(spark, ODD).withColumnRenamed("source", "decoded"), jobs.piece_model()).collect()
    assert rows[0].asDict().keys() == {"doc_id", "lang", "n_chars", "packed_ids", "decoded"}
    assert [r.decoded for r in sorted(rows)] == [(t or "").replace("▁", " ") for t in ODD]
    assert encode_and_decode(documents(spark, []), jobs.piece_model()).count() == 0


def base_spans(text):
    """The three base patterns as defined, without shortcuts."""
    found = []
    for kind, pattern, group, least in (
            ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
            ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]+", 0, 16)):
        found += [(m.start(), ("assign", "access", "hex").index(kind), m.end(), kind)
                  for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_base_secrets_equal_the_plain_patterns():
    rng = random.Random(5)
    bits = ["password", "Secret", "token", "api_key", "APIKEY", ": ", "=", " = '", '"', "abcdef0123456789", "AKIA", "ABCDEFGHIJ123456",
            "x", " ", "é", "deadbeef", "hunter2", "-", "\n"]
    for _ in range(4_000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(1, 14)))
        spans = [s for s in secret_scan.find_secrets(text) if s[2] != "guess"]
        assert ",".join(f"{k}:{a}:{b}" for a, b, k in spans) == base_spans(text), text


def test_guess_cost_prefers_patterns():
    cost = secret_scan.guesses
    assert cost("password1") < cost("qwerty2024") < cost("v9$Kq2!xLz")
    assert cost("aaaaaaaaaaaa") < cost("abcabcabcabc") < cost("kdurhsgwpqmz")
    assert cost("") == 0


def test_guessed_passwords_are_added_and_redacted(spark):
    texts = ['password: "v9$Kq2!xLz" ok', "password: changeme1", "password = ${DB_PASS_1}", None, "no secret here"]
    rows = secret_scan.scan_secrets(documents(spark, texts), redacted=True).orderBy("doc_id").collect()
    assert [[s.kind for s in r.secret_spans] for r in rows] == [["guess"], [], [], [], []]
    assert [r.redacted for r in rows] == ['password: "[SECRET]" ok', *texts[1:]]


def test_cost_alone_tells_passwords_from_words():
    # Credentials made up for the test.
    for text, secret in (("password: Gr$mx!Kv#pQz", True), ("pwd: kdurhsgwpq", True), ("passcode: 4839201745", True),
                         ("token: version2", False), ("secret: understood", False), ("password: __________", False)):
        assert [text[s:e] for s, e, _ in secret_scan.find_secrets(text)] == [text.split()[1]] * secret, text


def test_only_whole_placeholders_are_left_out():
    # Credentials and settings made up for the test.
    for value in ("<Xy9$Kq2!Lz", "${v9$Kq2!xLz} 7Gq", "{{v9$Kq2", "$(v9)$Kq2!xLz", "<v9$Kq2!xLz>"):
        assert [k for *_, k in secret_scan.find_secrets(f'password: "{value}"')] == ["guess"], value
    for value in ("${DB_PASSWORD_7}", "<your-Password_9>", "{{ vault.db_Pass9 }}", "%(db_Pass_99)s", "$(cat /run/Secret_99)"):
        assert not secret_scan.find_secrets(f'pwd: "{value}"'), value
    assert not secret_scan.find_secrets('api_key = os.environ["API_KEY"]')


def test_language_model_without_a_sample_knows_no_language():
    net = language.fit([], [])
    assert net.predict(["some text", ""])[0] == ["und", "und"]


def test_long_credentials_are_found_whole():
    # Credentials made up for the test.
    rng = random.Random(8)
    value = "".join(rng.choice("GHJKxyz!$#%&*") for _ in range(100_000))
    for before, secret, after in (("credentials: ", value[:300], " ok"), ('pwd = "', value[:300], '" ok'), ("credentials: ", value, ""),
                                  ("pwd: ", "=-" * 50_000 + value[:20], "")):
        assert secret_scan.find_secrets(before + secret + after) == [(len(before), len(before + secret), "guess")]
    assert secret_scan.find_secrets(f"pwd: {'=' * 100_000}") == []


def test_language_is_learned(spark):
    rng = random.Random(1)
    made = {"xx": ["thelo", "winda", "shorth"], "yy": ["éauré", "çoile", "queux"]}
    texts = [(" ".join(rng.choice(made[k]) for _ in range(60)), k) for k in made for _ in range(150)]
    net = language.fit(*zip(*texts), epochs=3)
    docs = documents(spark, [t for t, _ in texts[::30]] + [None, "", "123 !?", "WINDA " * 20_000])
    rows = language.identify_languages(docs, net).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == [k for _, k in texts[::30]] + ["und"] * 3 + ["xx"]
    assert all(0 <= r.score <= 1 for r in rows) and rows[-2].score == 0


def test_held_out_accuracy_of_language_and_quality(spark):
    folder = os.path.join(data_root(), "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    found = jobs.document_languages(spark, folder).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.97
    scored = jobs.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    good = scored[scored.quality == 1]
    assert (good.predicted == 1).mean() > 0.99
    assert (scored[scored.quality == 0].predicted == 0).mean() > 0.9


def test_quality_scores_odd_texts(spark):
    weights = np.zeros((1 << quality.BITS) + 1, np.float32)
    rows = quality.score_quality(documents(spark, ODD).withColumnRenamed("source", "score"), weights).collect()
    assert [r.score for r in rows] == [0.5] * len(ODD)


def test_token_digests(spark):
    folder = os.path.join(data_root(), "odd")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    library = encoder(jobs.piece_model()).library
    for row in jobs.token_round_trip(spark, folder).collect():
        ids = library.encode(texts[row.doc_id], add_bos=True, add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_guessed_password_is_whole_where_another_secret_covers_a_part():
    # Credentials made up for the test.
    text = 'password: "x!0123456789abcdef0123" then secret: "v9$Kq2!xLz" then 0123456789abcdef0'
    assert [(text[s:e], kind) for s, e, kind in secret_scan.find_secrets(text)] == [
        ("x!0123456789abcdef0123", "guess"), ("0123456789abcdef0123", "hex"), ("v9$Kq2!xLz", "guess"), ("0123456789abcdef0", "hex")]
    text = "token=abcdefghijkl$Secret99xyz and token=0123456789abcdef0123"
    spans = secret_scan.find_secrets(text)
    assert [kind for _, _, kind in spans] == ["assign", "guess", "assign", "hex"]
    assert secret_scan.redact(text, spans) == "[SECRET] and [SECRET]"


def test_a_column_named_text_stays_where_the_texts_have_another_name(spark):
    # The credential is made up for the test.
    docs = spark.createDataFrame([(1, "title", 'password: "v9$Kq2!xLz"'), (2, None, None)], "id int, text string, body string")
    model = jobs.piece_model()
    for found in (secret_scan.scan_secrets(docs, "body", redacted=True), encode_and_decode(docs, model, "body"),
                  quality.score_quality(docs, np.zeros(1 << quality.BITS), "body")):
        assert found.columns[:2] == ["id", "text"]
        assert [r.text for r in found.orderBy("id").collect()] == ["title", None]
    assert secret_scan.scan_secrets(docs, "body", redacted=True).orderBy("id").first().redacted == 'password: "[SECRET]"'


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_secret_digests(spark, name):
    folder = os.path.join(data_root(), name)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = jobs.secrets(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.base_sha256 == hashlib.sha256(base_spans(texts[row.doc_id]).encode()).hexdigest()

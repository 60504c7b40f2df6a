"""Each corpus operator on small rows made up here, against a direct computation."""

import gzip
import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reelscope.llm import chat_format, exact_dedup, html_text, mixing, packing, perplexity, quality, simhash, surrogates, warc
from reelscope.llm.common import stored
from reelscope.llm.components import components
from reelscope.llm.tokens import definition, encoder

SCHEMA = "doc_id long, text string, lang string, source string, digest string, size long"
WORDS = "alder birch cedar dogwood elm fir ginkgo hazel ivy juniper".split()


def _texts():
    rng = random.Random(3)
    prose = [" ".join(rng.choice(WORDS) for _ in range(n)) for n in (1, 2, 5, 60, 80, 300, 5000)]
    return [None, "", "  \n\t", "A", "a", "É", "é", "x\x0by z", "日本 語", "a\nb\na\nb", "<|endoftext|>", *prose, prose[3].upper(), prose[4] + " oak", prose[4]]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "s1", "s2"][i % 3], "other", 7) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_the_tokenizer(tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    ends = ["<|endoftext|>", "a<|endoftext|>b", "a <|endoftext|> b\n<|endoftext|>", "<|endoftext|><|endoftext|>", "<|endoftext"]
    texts = [*_texts(), *ends, " a", "a ", "a  b", "a\n\nb", "a\n b", "\r\nx", "don't it's", "a b", "\x01 x", "1 2 33"]
    ids, sizes = encoder(definition(tokenizer)).encode(pa.array(texts))
    want = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert sizes.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]


def test_packing(documents, nothing, tokenizer):
    twice = documents.unionByName(documents)
    got = packing.pack_documents(twice, tokenizer, 64, keep_ids=True).toPandas()
    assert got.groupby("sequence_id")["length"].sum().max() <= 64
    for _, rows in got.sort_values("offset").groupby("sequence_id"):
        assert (rows["length"].cumsum() - rows["length"]).tolist() == rows["offset"].tolist()
    long = got[got["doc_id"] == 17].sort_values(["piece", "sequence_id"])
    assert (long[long["piece"] > 0]["length"] == 64).all() and len(got[got["doc_id"] == 0]) == 2
    assert got["sequence_id"].nunique() <= math.ceil(got["length"].sum() / 64) + 1
    assert packing.pack_documents(nothing, tokenizer).count() == 0


def test_crossover_keeps_every_document():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 64, 200)
    one, two = np.zeros(200, np.int64), np.zeros(200, np.int64)
    packing.best_fit(lengths, np.arange(200), one, [], 64)
    packing.best_fit(lengths, np.argsort(-lengths), two, [], 64)
    child = packing.crossover(lengths, one, two, 64, rng)
    assert (child >= 0).all() and np.bincount(child, lengths).max() <= 64


def test_crossover_finds_the_best_packing():
    # Lengths where best fit needs a sequence too many in every order tried.
    lengths = np.random.default_rng(1).integers(10, 60, 80)

    def alone(order):
        return len(packing.best_fit(lengths, order, np.zeros(80, np.int64), [], 100))

    rng = np.random.default_rng(1)
    orders = [np.argsort(-lengths), *(rng.permutation(80) for _ in range(packing.POPULATION))]
    found = packing.evolve(lengths, 100, [], np.random.default_rng(1))
    assert np.bincount(found, lengths).max() <= 100
    assert len(np.unique(found)) == math.ceil(lengths.sum() / 100) < min(alone(order) for order in orders)


def test_packing_replaces_columns_of_its_names(spark):
    pieces = spark.createDataFrame([(1, 5, "a", "b"), (None, 5, "a", "b")], "id long, length long, offset string, sequence_id string")
    got = packing.pack(pieces, 8)
    assert sorted(got.columns) == ["id", "length", "offset", "sequence_id"] and {r["offset"] for r in got.collect()} == {0}


def test_exact_duplicates(documents, nothing):
    nameless = documents.where("doc_id in (3, 4)").withColumn("doc_id", F.lit(None).cast("long"))
    assert {(r["group_size"], r["kept"], r["keep_id"]) for r in exact_dedup.deduplicate(nameless).collect()} == {(2, True, None)}
    got = exact_dedup.deduplicate(documents).toPandas().set_index("doc_id")
    groups = {}
    for i, text in enumerate(_texts()):
        groups.setdefault((text or "").encode().lower(), []).append(i)
    for body, ids in groups.items():
        for i in ids:
            row = got.loc[i]
            assert (row["keep_id"], row["group_size"], row["kept"], row["text_sha256"]) == (max(ids), len(ids), i == max(ids), hashlib.sha256(body).hexdigest())
    assert exact_dedup.deduplicate(nothing).count() == 0


@pytest.mark.parametrize("stage", [corpus_pipeline.without_copies, corpus_pipeline.without_near_copies])
def test_repeated_ids_lose_only_copies(spark, stage):
    rows = [(1, "alder birch cedar"), (1, "alder birch cedar"), (2, "alder birch cedar"), (2, "elm fir ginkgo"), (None, "hazel ivy"), (None, "hazel ivy")]
    got = stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r["text"] for r in got.collect()) == ["alder birch cedar", "elm fir ginkgo", "hazel ivy"]


@pytest.mark.parametrize("n", [0, 1, 2, 7, 5000])
def test_filter_holds_its_keys(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 2**62, n)).astype(np.uint64)
    built = exact_dedup.build_filter(keys)
    assert exact_dedup.may_contain(keys, *built).all()
    assert exact_dedup.may_contain(np.arange(2000, dtype=np.uint64), *built).mean() < 0.05


def test_simhash_links(spark, documents, nothing):
    def brute(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [brute(t) for t in _texts()]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j in range(len(prints)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(prints))]
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(documents).collect()}
    assert got == {i: (f"{p:016x}", group[i]) for i, p in enumerate(prints)}
    assert simhash.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("bucket", [0, 3, 64])
@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_all_links_within_the_distance(spark, monkeypatch, distance, bucket):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    rng = random.Random(distance)
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    near = set()
    for base in (rng.getrandbits(64) for _ in range(3)):
        near |= {base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, distance + 2))) for _ in range(30)}
        near |= {base ^ (rng.getrandbits(32) << 32) for _ in range(5)}
    close = lambda p, q: ((p ^ q) % (1 << 64)).bit_count() <= distance
    found = simhash.links(spark.createDataFrame([(signed(p),) for p in near], "simhash long"), distance).toPandas()
    assert all(close(a, b) for a, b in found.itertuples(index=False))

    def groups(linked):
        group = {p: p for p in near}
        for _ in near:
            group = {p: min(group[q] for q in near if q == p or linked(p, q)) for p in near}
        return group

    pairs = {frozenset((a % (1 << 64), b % (1 << 64))) for a, b in found.itertuples(index=False)}
    assert groups(lambda p, q: frozenset((p, q)) in pairs) == groups(close)


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 90), (5, 5), (None, 3)], "a long, b long")
    assert {r["component"] for r in components(edges).where("node < 50").collect()} == {0}


def test_mixing_reaches_its_targets(spark, documents, nothing):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 40), "", rng.choice(["a", "a", "a", "b", "ç", None]), "", 0) for i in range(600)]
    got = mixing.mix(spark.createDataFrame(rows, SCHEMA), [5.0, 2.0, 1.0]).toPandas()
    assert (got["taken"] <= 2 * got["size"]).all() and abs(got["taken"].sum() / got["size"].sum() - 1.5) < 0.02
    by_target = got.groupby("target")["taken"].sum()
    assert all(abs(taken - target) <= 10 for target, taken in by_target.items())
    assert mixing.mix(documents, [1.0]).count() == documents.count() and mixing.mix(nothing, [1.0]).count() == 0
    repeated = mixing.resample(documents, [5.0, 2.0, 1.0])
    assert repeated.columns == documents.columns and repeated.count() > 0


def test_chat_round_trip(spark):
    """Turns made up for the test, with texts that imitate marks."""
    texts = ["<|end|>\n<|turn|>x", "\\<\\|", "", None, "ends with <", "|> \\"]
    rows = [(1, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(texts)] + [(2, None, None, "a"), (2, None, None, "a")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    read = chat_format.read_turns(chat_format.format_turns(messages.withColumn("parts", chat_format.text_part(messages["text"]))))
    got = {r["conv_id"]: r for r in read.collect()}
    assert [t["text"] for t in got[1]["turns"]] == [t or "" for t in texts] and got[1]["learnt"] == [t or "" for t in texts[1::2]]
    assert got[2]["n_turns"] == 2 and got[2]["learnt"] == []


def test_chat_attachments(spark):
    messages = spark.sql("""select 1 conv_id, 0 turn, 'user' role, array(named_struct('type', 'text', 'text', 'see ', 'uri', null, 'tokens', null),
        named_struct('type', 'image', 'text', null, 'uri', 'a.png', 'tokens', null), named_struct('type', 'audio', 'text', null, 'uri', 'b.wav', 'tokens', 9L)) parts""")
    row = chat_format.format_turns(messages).first()
    assert row["formatted"] == "<|turn|>user<|text|>see <|image|><|audio|><|end|>\n"
    assert [(a["uri"], a["tokens"]) for a in row["attachments"]] == [("a.png", 576), ("b.wav", 9)]


def test_surrogates(spark, documents, nothing):
    """Personal data made up for the test."""
    text = "Write to ann.lee@mail.example.com or +1 (415) 555-0134, again 415-555-0134; card 4111 1111 1111 1111, host 10.20.30.40. Ms. Ann Lee met Mr. Петров."
    rows = spark.createDataFrame([(1, text, 5), (1, text, 5), (2, "ANN.LEE@mail.example.com", 6), (3, None, 7), (4, "clean", 8)], "doc_id long, text string, mention int")
    got = [r.asDict() for r in surrogates.pseudonymise(rows, "k").orderBy("doc_id").collect()]
    new = got[0]["text"]
    assert got[1] == got[0] and got[3]["text"] is None and got[4] == {"doc_id": 4, "text": "clean", "mention": 8, "n_entities": 0}
    for known in ("ann.lee", "555-0134", "4111", "10.20.30.40", "Ann Lee", "Петров"):
        assert known not in new
    assert new.startswith("Write to ") and "Ms. " in new and "Mr. " in new and got[2]["text"].lower() == new.split()[2].lower()
    assert surrogates.pseudonymise(nothing, "k").count() == 0 and surrogates.pseudonymise(documents, "k").count() == documents.count()


def test_surrogates_of_one_person_agree(spark):
    """Personal data made up for the test."""
    given = "Adam Brad Carl Dean Eric Fred Glen Hank Ivan Jack Kurt Liam".split()
    people = ["Mr. John Smith", "Mr. Smith", "Mr Smith", "Mrs. Smith", *(f"Mr. {name} Smith" for name in given)]
    phones = ["+1 (415) 555-0134", "415-555-0134", "+44 20 7946 0958", "020 7946 0958"]
    rows = spark.createDataFrame(list(enumerate(people + phones)), "doc_id long, text string")
    got = [r["text"] for r in surrogates.pseudonymise(rows, "k").orderBy("doc_id").collect()]
    names, numbers = got[:len(people)], ["".join(filter(str.isdigit, n)) for n in got[len(people):]]
    assert len({n.split()[-1] for n in names}) == 1 and "Smith" not in names[0] and len(set(names)) == len(names)
    assert numbers[0] == "1" + numbers[1] and numbers[2][2:] == numbers[3][1:] and numbers[1] != "4155550134"


def test_surrogates_do_not_run_out(spark):
    """All names of two letters, made up for the test, in a table whose columns have names that the operator uses too."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [(i, f"Mr. {a.upper()}{b}", "1", "2", "3", 4) for i, (a, b) in enumerate((a, b) for a in letters for b in letters)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, new string, i string, row_id string, n_entities int")
    got = surrogates.pseudonymise(frame, "k")
    assert got.columns == [*(c for c in frame.columns if c != "n_entities"), "n_entities"]
    made = [r["text"] for r in got.collect()]
    assert len(set(made)) == 676 and not set(made) & {r[1] for r in rows}


def test_quality_is_learnt(spark, nothing):
    rng = random.Random(4)
    good = [(i, " ".join(rng.choice(WORDS) for _ in range(rng.randint(5, 80))) + ".") for i in range(0, 400, 2)]
    bad = [(i, " ".join([rng.choice(WORDS).upper() + "!!"] * rng.randint(5, 80))) for i in range(1, 400, 2)]
    rows = spark.createDataFrame(good + bad + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(400)] + [(7000, 1), (2, None)], "doc_id long, quality int")
    model = quality.train(rows, labels.where(~quality.held_out("doc_id")))
    got = rows.select("doc_id", quality.score_column(spark, model, rows["text"]).alias("score")).toPandas()
    held = got[got["doc_id"] < 400]
    assert ((held["score"] >= 0.5) == (held["doc_id"] % 2 == 0)).mean() > 0.97 and got["score"].between(0, 1).all()
    assert quality.train(nothing, labels).score(np.zeros(0, np.int32), [0.0] * quality.STATISTICS) == pytest.approx(0.5, abs=0.01)


def test_pairs_from_squared_sums():
    rng = np.random.default_rng(0)
    machine = quality.fit([])
    machine.hidden = rng.normal(size=machine.hidden.shape)
    words, statistics = rng.integers(0, quality.WORD_SLOTS, 6).astype(np.int32), [0.5] * quality.STATISTICS
    parts = [(machine.hidden[w], 1 / 6) for w in words] + [(machine.hidden[s], 1.0) for s in machine.bins(np.array([statistics]))[0]]
    pairs = sum(a @ b * x * y for i, (a, x) in enumerate(parts) for b, y in parts[:i])
    assert machine.score(words, statistics) == pytest.approx(1 / (1 + math.exp(-np.clip(machine.bias + pairs, -30, 30))))


def test_quality_rules(documents, nothing):
    got = perplexity.judge(documents).toPandas().set_index("doc_id")
    for i, text in enumerate(_texts()):
        words = [w.decode() for w in (text or "").encode().split()]
        windows = list(zip(words, words[1:], words[2:], strict=False))
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 1000 else None
        assert (got.loc[i, "n_words"], got.loc[i, "word_chars"]) == (len(words), sum(map(len, words)))
        assert covered is None or got.loc[i, "n_repeat_words"] == len(covered)
        assert not (got.loc[i, "kept"] and len(words) < 50)
    assert got.loc[9, "n_dup_lines"] == 2 and perplexity.judge(nothing).count() == 0


def test_marked_up_texts_are_rejected(spark):
    """Prose made up for the test, and the same kind of prose with marks behind or between its words."""
    rng = random.Random(6)
    prose = [["".join(rng.choices("an be ri to lu ed sho mi".split(), k=rng.randint(2, 4))) for _ in range(150)] for _ in range(80)]
    rows = [(i, " ".join(words), "en") for i, words in enumerate(prose[:70])]
    rows += [(100 + i, " ".join(w + rng.choice(["###", "&&&", "$$$"]) for w in words), "en") for i, words in enumerate(prose[70:75])]
    rows += [(200 + i, " | ".join(words), "en") for i, words in enumerate(prose[75:])]
    got = perplexity.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).toPandas()
    assert not got["base_failed"].any() and (got["kept"] == (got["doc_id"] < 100)).all()


def _kneser_ney(words):
    """The log probability of a word by the definition, with plain counts of its characters."""
    def grams(word, order=4):
        padded = "<" * 3 + word + ">"
        return [padded[i - order + 1:i + 1] for i in range(3, len(padded))]

    levels = {4: Counter(g for word in words for g in grams(word))}
    for order in (3, 2, 1):
        levels[order] = Counter(g[1:] for g in levels[order + 1])
    cuts, totals, rests = {}, {}, {}
    for order, counts in levels.items():
        seen = Counter(counts.values())
        ratio = seen[1] / (seen[1] + 2 * seen[2]) if seen[1] + seen[2] else 0.5
        for i in (1, 2, 3):
            cut = i - (i + 1) * ratio * seen[i + 1] / seen[i] if seen[i] else i * 0.5
            cuts[order, i] = min(i - 0.05, max(0.05, cut))
        for g, n in counts.items():
            totals[order, g[:-1]] = totals.get((order, g[:-1]), 0) + n
            rests[order, g[:-1]] = rests.get((order, g[:-1]), 0) + cuts[order, min(n, 3)]

    def p(g):
        order = len(g)
        if not order:
            return 1 / (len(levels[1]) + 1)
        total = totals.get((order, g[:-1]))
        n = levels[order][g]
        if order == 1 and not n:
            return rests[1, ""] / total / 65536
        rest = p(g[1:]) * (rests[order, g[:-1]] / total if total else 1)
        return rest + ((n - cuts[order, min(n, 3)]) / total if n else 0)

    return lambda word: sum(math.log(p(g)) for g in grams(word))


def test_model_equals_its_definition(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdé", weights=[9, 5, 3, 1, 1], k=rng.randint(1, 6))) for _ in range(400)]
    rows = spark.createDataFrame([(" ".join(words[i:i + 40]), "x") for i in range(0, 400, 40)] + [("other words", "y")], "text string, lang string")
    model = perplexity.NgramModel(stored(perplexity.model_table(stored(perplexity.ngram_counts(rows), "counts")), "model"))
    tried, direct = ["a", "abc", "éa", "ddddd", "zab", "bacab", words[0]], _kneser_ney(words)
    assert model.word_scores(pa.array(tried), "x") == pytest.approx([direct(w) for w in tried], rel=1e-5)
    assert model.word_scores(pa.array(["ab"]), "unseen language")[0] < -20


def test_texts_of_the_commonest_words_are_rejected(spark):
    """Prose made up for the test from rare and common words, and texts of the common ones alone."""
    rng = random.Random(9)
    common, rare = ["an", "be", "ri", "to", "lu", "ed", "sho", "mi"], ["".join(rng.choices("abcdefghijklmnoprstuvwz", k=8)) for _ in range(3000)]
    texts = [" ".join(rng.choice(rare if rng.random() < 0.5 else common) for _ in range(150)) for _ in range(80)]
    texts += [" ".join(rng.choices(common, k=60)) for _ in range(3)]
    got = perplexity.judge(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")).toPandas()
    assert not got["base_failed"].any() and (got["kept"] == (got["doc_id"] < 80)).all()


PAGE = ('<html><head><title>t</title><script>if (a<b) "</p>"</script></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">We use it</div>'
        "<article><h1>Big &amp; small {0}</h1><p>One <b>bo</b>ld\n word {0}<p>Two<ul><li>i</li><li>j {0}</li></ul></article>"
        '<section class="comments"><p>First!</p></section><form><p>Mail</p></form><footer>&copy; x</footer></body></html>')


def test_main_text(spark):
    rows = [(i, "http://h.example.org/a", PAGE.format(i)) for i in range(5)]
    rows += [(7, "http://h.example.org/b", PAGE[:-200]), (8, None, None), (9, "x", ""), (10, "http://k.example.org", "<div><p>Just text</div>"), (10, "http://k.example.org", "<div><p>Just text</div>")]
    got = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).toPandas()
    text = dict(zip(got["page_id"], got["text"], strict=True))
    assert text[3] == "Big & small 3\n\nOne bold word 3\n\nTwo\n\ni\n\nj 3" and text[8] == text[9] == "" and text[10] == "Just text" and len(got) == 10
    assert (got["n_chars"] == got["text"].str.len()).all()


def _main_texts(spark, *pages, urls=None):
    rows = [(i, urls[i] if urls else f"http://h.example.org/{i}", page) for i, page in enumerate(pages)]
    return [r["text"] for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_each_page_has_its_own_layout(spark):
    assert _main_texts(spark, "<article><p>One</article>", "<div><p>Two</div>") == ["One", "Two"]


def test_names_of_page_containers(spark):
    side = '<div class="sidebar"><p>Aside</div>'
    got = _main_texts(spark, f'<div class="layout with-sidebar"><article><p>One text</article>{side}</div>', f'<div class="has-header"><h1>Two</h1><p>More text</p>{side}</div>',
                      '<main><h1>Three</h1><p>Short</p><div class="comments"><p>A comment that is longer</div></main>')
    assert got == ["One text", "Two\n\nMore text", "Three\n\nShort"]


def test_headings_that_articles_share_stay(spark):
    steps = [f"<article><h1>Dish {i}</h1><h2>Ingredients</h2><p>Salt {i}<h2>Method</h2><p>Stir {i}<p>Read more on our site</article>" for i in range(4)]
    assert _main_texts(spark, *steps)[2] == "Dish 2\n\nIngredients\n\nSalt 2\n\nMethod\n\nStir 2"


def test_pages_without_text_and_very_long_ones(spark):
    assert html_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    long = "<article>" + "".join(f"<p>{'word ' * (i % 7 + 1)}{i}</p><ul><li>{i}</ul>" for i in range(20_000)) + "</article>"
    (text,) = _main_texts(spark, long)
    assert text.count("\n\n") == 39_999 and text.endswith("19999")


def test_repeated_text_inside_articles(spark):
    pages = [f"<article><h1>Title {i}</h1>{''.join(f'<p>Text {i} {j}' for j in range(i + 1))}<p>Read more on our site</article>" for i in range(4)]
    assert _main_texts(spark, *pages)[1] == "Title 1\n\nText 1 0\n\nText 1 1"


def test_copies_of_one_page_are_no_template(spark):
    page = "<div><h1>Title</h1><p>Only text</div>"
    captures = [page] * 3 + ["<div><h1>Title</h1><p>More text</div>"]
    assert _main_texts(spark, *captures)[2:] == ["Title\n\nOnly text", "Title\n\nMore text"]


def test_alignment_finds_repeats_and_options():
    one = html_text.folded("ul li #a li #a li #a p".split())
    two = html_text.folded("ul li #a h2 p".split())
    merged = [(g.tokens, g.repeats, g.optional) for g in html_text.aligned(one, two)]
    assert merged == [(("ul",), False, False), (("li", "#a"), True, False), (("h2",), False, True), (("p",), False, False)]


def test_archives(spark, tmp_path):
    big, odd = "x" * 1200, "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 60
    rows = [(1, "http://a", big), (2, "u\r\nWARC-Type: x", big), (3, None, big), (4, "b", "small"), (5, "b", "small"), (6, "b", None), (7, "c", odd), (8, "c", odd)]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    records = warc.read_archives(spark, folder)
    got = {r["page_id"]: r for r in warc.resolved_headers(records).collect()}
    assert {i: r["refers_to"] for i, r in got.items()} == {1: 3, 2: 3, 3: None, 4: None, 5: None, 6: None, 7: 8, 8: None}
    assert all(got[i]["payload_bytes"] == len((t or "").encode()) and got[i]["payload_digest"] == hashlib.sha1((t or "").encode()).hexdigest() for i, _, t in rows)
    assert {bytes(r["payload"]) for r in records.where("page_id = 8").collect()} == {odd.encode()}


def test_archive_of_many_members():
    record = b"WARC/1.1\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    assert [block for _, block in warc.records_of(b"".join(map(gzip.compress, [record] * 3)))] == [b"ab"] * 3

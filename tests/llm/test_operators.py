"""Corpus operators against brute force, on small texts made up for the tests."""

import os
import random
import zlib
from collections import Counter, defaultdict

import pytest

from retailake.llm import bpe, html_text, lines, packing, quality_rules, queries, simhash, sketches, substrings, token_rollup, toxicity

SCHEMA = "doc_id long, text string, source string, row string, node long, a string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(n))


def odd_rows():
    """Nulls, empty and blank texts, repeated rows, a long text, ties and near copies."""
    base = words(1, 60)
    near = base.replace(base.split()[30], "changed", 1)
    texts = [(1, base), (2, near), (3, base), (3, base), (4, None), (None, "some words"), (None, None), (5, ""),
             (6, " \n\t"), (7, words(2, 20_000)), (8, f"{words(3, 10)}\n{base}\n{words(4, 10)}"), (9, "é ñ ü 漢字"),
             (10, "x " * 300)]
    return [(i, t, None if i == 2 else "s" + str((i or 0) % 2), "clash", 0, "clash") for i, t in texts]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, empty):
    got = Counter((r.doc_id, r.text, r.n_words, r.n_removed) for r in substrings.remove_repeated_passages(docs, 12).collect())
    split = [(i, t, (t or "").encode().split()) for i, t, *_ in odd_rows()]
    seen = Counter(tuple(w[k:k + 12]) for _, _, w in split for k in range(len(w) - 11))
    expected = Counter()
    for i, t, w in split:
        gone = {j for k in range(len(w) - 11) if seen[tuple(w[k:k + 12])] > 1 for j in range(k, k + 12)}
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone).decode()
        expected[i, None if t is None else kept, len(w), len(gone)] += 1
    assert got == expected
    assert substrings.remove_repeated_passages(empty).count() == 0


def test_passages_around_a_common_one(spark):
    shared = words(6, 8)
    docs = spark.range(400_000).selectExpr("id doc_id", f"concat('{shared} w', if(id < 10, id div 2, id)) text")
    found = substrings.remove_repeated_passages(docs, 9).where("n_removed > 0").collect()
    assert {r.doc_id for r in found} == set(range(10))
    assert substrings._all_runs(docs, 9).groupBy("slot").count().where("count > 5000").count() == 0


def test_simhash_groups(docs, empty):
    rows = simhash.near_duplicate_groups(docs).collect()
    prints = [(r[0], simhash.fingerprint(r[1])) for r in odd_rows()]
    group = {p: {p} for _, p in prints}
    for p in list(group):
        for q in list(group):
            if (p ^ q).bit_count() <= 4 and group[p] is not group[q]:
                group[p] |= group[q]
                for member in group[p]:
                    group[member] = group[p]
    low = {p: min((i for i, q in prints if i is not None and q in group[p]), default=None) for _, p in prints}
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in rows) == Counter(
        (i, f"{p:016x}", low[p]) for i, p in prints)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len({id(g) for g in group.values()})
    assert simhash.keep_one_per_group(empty).count() == 0


def test_links_in_a_large_group(spark):
    pick = random.Random(5)
    near = {sum(1 << b for b in pick.sample(range(60), 2)) for _ in range(800)}
    links = simhash.fingerprint_links(spark.createDataFrame([(n,) for n in near], "node long"))
    from retailake.llm.components import connected_components
    assert connected_components(links).select("component").distinct().count() == 1


def test_repeated_lines(docs, empty):
    out = {(r.doc_id, r.text) for r in lines.remove_repeated_lines(docs).collect()}
    assert (1, odd_rows()[0][1]) in out and (2, "") in out and (3, "") in out
    assert (8, f"{words(3, 10)}\n{words(4, 10)}") in out
    assert {(4, None), (5, ""), (6, " \n\t"), (None, None), (None, "some words")} <= out
    assert lines.remove_repeated_lines(empty).count() == 0
    assert {r.doc_id: r.n_removed for r in lines.line_report(docs).collect()}[8] == 1


def test_similar_lines_far_from_the_first_of_their_bucket(spark):
    # All lines share their beginning, but only the two of each pair are similar.
    shared, rows = words(5, 51), []
    for i in range(300):
        line = f"{shared} {words(100 + i, 9)}"
        rows += [(2 * i, line), (2 * i + 1, line + " end")]
    got = lines.line_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.n_removed} == {2 * i + 1 for i in range(300)}


def test_lines_of_long_words(spark):
    # Addresses and sentences made up for the test.
    page = "https://www.example.org/news/2024/a-long-title-about-nothing-in-particular-{}.html"
    rows = ["https://www.example.org/news/2024/spring", "https://www.example.net/shop/cart?item=1234567",
            "今日は朝からとても良い天気なので公園へ散歩に行きました", "今日は朝からとても良い映画を三本も続けて見てしまった",
            "Thintionble onwh.", "Thintionble$$$ onwh.", page.format(1), page.format(2)]
    got = lines.line_report(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.n_removed} == {7}


def test_bpe_round_trip(docs, empty):
    import tiktoken
    from retailake.llm.pretokens import PATTERN
    ranks = {p: i for i, p in enumerate(bpe.read_ranks(RANKS))}
    encoding = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in bpe.decode(bpe.encode(docs, RANKS), RANKS).collect():
        assert r.ids == encoding.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()
    assert bpe.encode(empty, RANKS).count() == 0


def test_packing_places_every_token_once(docs, empty):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = Counter()
    for i, t, *_ in odd_rows():
        ids[i, len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1] += 1
    pieces = packing.pack_documents(docs, TOKENIZER, length=64, quantum=16).collect()
    assert sum(p.length for p in pieces) == sum(n * k for (_, n), k in ids.items())
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0
    short = next(p for p in pieces if p.doc_id == 5)
    assert (short.length, short.ids_crc32) == (1, zlib.crc32(bytes(4)))
    assert packing.pack_documents(empty, TOKENIZER).count() == 0


def test_packing_keeps_the_mixture():
    plan = list(packing.fill({"a": [5000] * 6, "b": [700] * 14}, {"a": 3, "b": 1}, 1024, 128))
    share = Counter()
    for source, _, _, size, sequence, _ in plan:
        if sequence < 20:
            share[source] += size
    assert abs(share["a"] / sum(share.values()) - 0.75) < 0.02


def test_text_statistics(docs, empty):
    for r in quality_rules.text_statistics(docs).collect():
        if r.doc_id == 10:
            assert (r.n_words, r.word_chars, r.n_repeat_words) == (300, 300, 300)
        if r.doc_id in (4, 5, 6):
            assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (0, 0, 0, 0)
    assert quality_rules.text_statistics(empty).count() == 0


def test_rules_are_learned(spark):
    pick = random.Random(3)
    rows = []
    for i in range(600):
        bad = i % 5 == 0
        rows.append({f: pick.random() * 0.1 for f in quality_rules.FEATURES} | {"bad": bad, "symbol_share": 0.3 + pick.random() / 9 if bad else pick.random() * 0.2})
    rules = quality_rules.learn_rules(rows)
    df = spark.createDataFrame([{k: v for k, v in r.items()} for r in rows])
    assert df.where(quality_rules.passes(rules) == df["bad"]).count() <= 6
    assert quality_rules.learn_rules([]) == []


def test_judge_without_labels(docs, spark):
    got = quality_rules.judge(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert got.where("kept = base_failed").count() == 0


def test_page_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="home sidebar"><nav><a>menu</a></nav>
      <div class="ad">buy</div><article><h1>Head &amp; tail</h1><p><b>First  text.<br><p>Second
      text.</p><form><input>send</form><section id="comments"><p>I disagree</p></section></article>
      <aside>more</aside><footer>&copy; us</footer><script>var a="</p>";</script></body></html>"""
    assert html_text.main_text(page) == "Head & tail\n\nFirst text.\n\nSecond text."
    plain = "<div><ul><li><a>x</a></li></ul></div>" + "<p>A long paragraph of the story itself.</p>" * 4
    assert html_text.main_text(plain).count("story") == 4
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p></p>") == ""


def test_page_text_below_names_that_suggest_extras():
    story = "A long paragraph of the story itself, with all that belongs to it."
    page = f"""<p>stray</p><div class="content has-sidebar"><article><div class="entry-header"><h1>Title</h1></div>
      <p>{story}</p><section id="related-work"><h2 id="search-results">Found</h2><p>{story} Again.</p></section></article>
      <article><p>{story} Second.</p></article></div><div class="share"><a href="/">Share this</a></div>"""
    text = html_text.main_text(page).split("\n\n")
    assert text == ["Title", story, "Found", f"{story} Again.", f"{story} Second."]
    wrapped = f'<p>stray</p><div class="sidebar"><p>{story}</p><p>{story}</p></div>'
    assert html_text.main_text(wrapped).count(story) == 2


def test_fingerprints(docs, empty):
    paired = sketches.with_next_text(docs.where("doc_id is not null").dropDuplicates(["doc_id"]))
    following = {r.doc_id: r.next_text for r in paired.collect()}
    texts = {i: t for i, t, *_ in odd_rows() if i is not None}
    order = sorted(texts)
    assert following == {i: texts[order[(k + 1) % len(order)]] for k, i in enumerate(order)}
    assert sketches.with_next_text(empty).count() == 0
    base, half = words(8, 4000), words(9, 2000)
    joined = sketches.sketch(f"{base} {half}")
    assert sketches.likeness(joined, sketches.sketch(half)) > 0.97
    assert sketches.likeness(sketches.sketch(base), sketches.sketch(half)) < 0.05
    assert sketches.likeness(sketches.sketch(""), sketches.sketch(None)) == 1.0
    assert (sketches.from_string(sketches.to_string(joined)) == joined).all()


def test_misspelled_terms():
    lexicon = toxicity.Lexicon(["idiot", "scum"], ["blarg"])
    assert [lexicon.match(w) for w in ("idiot", "idiott", "idot", "idjot", "idjjot", "scun", "blargish", "fine")] == [
        3, 1, 1, 1, 0, 0, 2, 0]
    assert lexicon.case('he said "idiot" to me') == "word quoted"
    assert lexicon.case("idiot and scum") == "word several" and lexicon.case(None) == "none"


def test_toxicity_is_learned(spark, docs):
    # Invented insults mark every fourth text as toxic.
    rows = [(i, words(i, 40) + (" zorgon " + words(-i, 5) + " vilkrum" if i % 4 == 0 else "")) for i in range(1, 400)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1, 200)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    lexicon = toxicity.learn(made, labels)
    scored = toxicity.score(made, lexicon)
    assert scored.where("(score >= 0.7) <> (doc_id % 4 = 0)").count() == 0
    assert toxicity.score(docs, lexicon).where("score between 0 and 1").count() == len(odd_rows())


def test_misspelled_beginning_of_a_family(spark):
    # Invented insults that share their beginning mark every second text as toxic.
    family = ["zorgon", "zorgons", "zorgonic", "zorgonism"]
    rows = [(i, words(i, 20) + (f" {family[i // 2 % 4]} " + words(-i, 5) if i % 2 == 0 else ""), int(i % 2 == 0)) for i in range(1, 300)]
    made = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn(made, made.select("doc_id", "toxic"))
    assert lexicon.stems and [lexicon.match(w) for w in ("zorgonish", "zorjon", "zrgonic")] == [2, 1, 1]


def test_token_rollup(spark, scratch):
    folder = f"{scratch}/rollup"
    schema = "source string, lang string, tokenizer string, op string, n_tokens long, old_tokens long"
    first = spark.createDataFrame([("s", "en", "v1", "insert", 10, None), ("s", "en", "v1", "insert", 5, None),
                                   (None, "de", "v1", "insert", None, None)], schema)
    second = spark.createDataFrame([("s", "en", "v1", "delete", 10, None), ("s", "en", "v1", "revise", 8, 5)], schema)
    for batch, changes in (("1", first), ("2", second), ("2", second), ("1", first)):
        token_rollup.commit_batch(changes, folder, batch)
    assert {tuple(r) for r in token_rollup.totals(spark, folder).collect()} == {("s", "en", "v1", 1, 8), (None, "de", "v1", 1, 0)}
    with pytest.raises(Exception, match="unknown change"):
        token_rollup.commit_batch(first.replace("insert", "merge"), folder, "3")


def test_token_totals_come_from_all_kinds_of_changes(docs, spark, scratch, monkeypatch):
    made = docs.selectExpr("source", "if(doc_id % 2 = 0, 'en', 'de') lang", "text")
    more = spark.createDataFrame([("s1", "en", words(i, 9)) for i in range(40)], made.schema)
    made.union(more).write.parquet(f"{scratch}/documents.parquet")
    committed = []

    def commit(changes, folder, batch):
        committed.append((batch, {r.op for r in changes.select("op").distinct().collect()}))
        token_rollup.commit_batch(changes, folder, batch)
    monkeypatch.setattr(queries, "commit_batch", commit)
    got = {tuple(r) for r in queries.token_totals(spark, scratch).collect()}
    assert committed[1:] == [("corrections", {"insert", "delete", "revise"})] * 2
    counted = token_rollup.count_tokens(made.union(more), TOKENIZER, "byte_bpe_50k")
    assert got == {tuple(r) for r in counted.groupBy("source", "lang", "tokenizer").agg({"*": "count", "n_tokens": "sum"})
                   .select("source", "lang", "tokenizer", "count(1)", "sum(n_tokens)").collect()}


@pytest.mark.parametrize("size,most", [(4, 0.001), (20, 0.13), (200, 0.13), (1000, 0.09)])
def test_likeness_is_close_to_containment(size, most):
    def shingles(text):
        data = text.encode()
        return {data[i:i + sketches.SHINGLE_BYTES] for i in range(len(data) - sketches.SHINGLE_BYTES + 1)}
    errors = []
    for seed in range(40):
        text = words(seed, size).split()
        cut = random.Random(seed).randint(0, size)
        one, other = " ".join(text), " ".join(text[:cut] + words(seed + 100, size - cut).split())
        a, b = shingles(one), shingles(other)
        exact = len(a & b) / min(len(a), len(b))
        errors.append(abs(sketches.likeness(sketches.sketch(one), sketches.sketch(other)) - exact))
    assert sum(errors) / len(errors) <= most


def test_fingerprints_of_a_table(spark, docs, empty):
    texts, near = {"text": "row", "other": None}, {"a": ("text", "other")}
    for table, size in ((docs, len(odd_rows())), (empty, 0)):
        rows = sketches.add_fingerprints(table.withColumn("other", sketches.half_replaced(table.text, table.text)), texts, near).collect()
        assert len(rows) == size
        for r in rows:
            assert r.row == sketches.to_string(sketches.sketch(r.text)) and (r.a == 1 or r.text)


@pytest.mark.parametrize("count", [3, 40])
def test_comments_stay_out_however_many(count):
    story = "<p>A long paragraph of the story itself, with all that belongs to it and more.</p>" * 4
    comment = '<div class="comment"><p><b>Ann</b></p><p>I <i>liked</i> this very much, thank you for writing it.</p></div>'
    text = html_text.main_text(f"<article><h1>Title</h1>{story}<section>{comment * count}</section></article>")
    assert text.count("story") == 4 and "liked" not in text


def test_page_texts_of_a_table(spark):
    rows = [(1, "<p>One  &amp; two</p>", "clash"), (1, "<p>One  &amp; two</p>", "clash"), (2, None, "clash"), (None, "", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert sorted(map(str, ((r.page_id, r.text) for r in html_text.extract_text(pages).collect()))) == sorted(map(str, [
        (1, "One & two"), (1, "One & two"), (2, ""), (None, "")]))
    assert html_text.extract_text(pages.where("false")).count() == 0

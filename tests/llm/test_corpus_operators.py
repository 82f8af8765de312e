"""Corpus operators against brute force, on small rows made up for the test.

Every table has nulls, empty and blank texts, repeated texts, a long text and an extra column.
"""

import hashlib
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import decontaminate, exact_dedup, jaccard_join, mixing, ngram_trie
from strata.llm.chat_format import conversation_digests, format_conversations
from strata.llm.html_text import extract_main_text, main_text, parse_page
from strata.llm.language_id import documents_in_a_language, has_letter, identify_languages, languages_of_documents, train_on
from strata.llm.license_scan import WordAutomaton, scan_licenses, split_words
from strata.llm.token_counts import WORD_END, PieceCounter, count_tokens
from strata.llm.words import hash_words, shingle_sets
from strata.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, copies string"
SPACE = re.compile(r"[\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def words_of(text):
    return [w for w in SPACE.split(lower(text)) if w]


@pytest.fixture(scope="module")
def rows():
    """Random sentences, copies with changed spaces or case, near copies and odd texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abdeilmnorst", k=rng.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(8, 60))) for _ in range(60)]
    for k in range(0, 40, 4):
        changed = texts[k].split()
        changed[len(changed) // 2] = "Other"
        texts += [texts[k].replace(" ", " \n", 3), texts[k].title(), " ".join(changed), " ".join(changed[:-2])]
    texts += [None, "", " \t\n", "one", "one two three", "ONE two\tthree", "x " * 5000, "Ünï çödé ✓ ß", "123 456!"]
    return [(i, t, rng.choice(["aa", "bb", None]), rng.choice(["s1", "s2", None]), "extra") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, rows, empty):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[SPACE.sub("", text or "")].append((-len(text or ""), i))
    expected = {i: (min(g)[1], len(g), hashlib.sha256(content.encode()).hexdigest())
                for content, g in groups.items() for _, i in g}
    got = exact_dedup.exact_duplicates(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in got} == expected and len(got) == len(rows)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)
    assert exact_dedup.drop_exact_duplicates(docs).count() == len(groups)
    assert exact_dedup.exact_duplicates(empty).count() == 0


@pytest.mark.parametrize("region_rows", [20_000, 2])
def test_near_duplicates(docs, rows, region_rows):
    sets = {}
    for i, text, *_ in rows:
        w = words_of(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set()
    label = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {i: low if c == high else c for i, c in label.items()}
    got = jaccard_join.near_duplicate_components(docs, region_rows=region_rows).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates_of_nothing(empty):
    assert jaccard_join.near_duplicate_components(empty).count() == 0


def test_one_shared_shingle_does_not_connect_near_duplicate_regions(spark, monkeypatch):
    """Also where each text's own shingle has a hash close to that of a frequent one."""
    def slots(texts):
        return [int(s[0] >> np.uint64(40)) for words in hash_words(pa.array(texts)) for _, s in shingle_sets(words)]

    frequent = [f"f{i} of the old town" for i in range(20_000)]
    own = [f"w{i} b c d e" for i in range(20_000)]
    by_slot = dict(zip(slots(frequent), frequent))
    near = [(text, by_slot[slot]) for text, slot in zip(own, slots(own)) if slot in by_slot][:2]
    texts = [f"{text} f" for text, _ in near] + [f"{k} {other}" for _, other in near for k in range(4)]
    linked = []

    def components(nodes, edges):
        linked.extend(edges.collect())
        return connected_components(nodes, edges)

    monkeypatch.setattr(jaccard_join, "connected_components", components)
    got = jaccard_join.near_duplicate_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert len(near) == 2 and all(r.component_id == r.doc_id for r in got.collect())
    assert linked == []


def test_region_join_matches_all_pairs():
    rng = np.random.default_rng(3)
    base = [rng.choice(4000, 60, replace=False) for _ in range(12)]
    sets = []
    for k in range(300):  # drifting copies: chains of links, and cells that need windows
        s = set(base[k % 12].tolist())
        for _ in range(rng.integers(0, 14)):
            s.discard(int(rng.choice(base[k % 12])))
            s.add(int(rng.integers(4000, 4300)))
        sets.append(np.array(sorted(s), np.uint64))
    region = jaccard_join._Region(sets, 75)
    region.join(np.arange(len(sets)))
    label = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        common = len(np.intersect1d(sets[a], sets[b]))
        if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((label[a], label[b]))
            label = [low if c == high else c for c in label]
    assert region.label.tolist() == label


def test_many_copies_of_one_text_are_not_all_compared(monkeypatch):
    """Copies with too many edits to link are compared with few others, not with the whole region."""
    rng = np.random.default_rng(5)
    sets = []
    for k in range(400):
        edits = int(rng.integers(0, 90))
        kept = rng.choice(400, 400 - edits, replace=False)
        sets.append(np.append(kept, rng.integers(400, 20_000, edits + k % 3)).astype(np.uint64))
    sets = [np.unique(s) for s in sets]
    measured = []
    measure = jaccard_join._Region.measure
    monkeypatch.setattr(jaccard_join._Region, "measure", lambda self, pivot: measured.append(pivot) or measure(self, pivot))
    region = jaccard_join._Region(sets, 75)
    region.join(np.arange(len(sets)))
    label = np.arange(len(sets))
    plain = [set(s.tolist()) for s in sets]
    for a, b in itertools.combinations(range(len(sets)), 2):
        if label[a] != label[b] and 100 * len(plain[a] & plain[b]) >= 75 * len(plain[a] | plain[b]):
            label[np.isin(label, [label[a], label[b]])] = min(label[a], label[b])
    assert region.label.tolist() == label.tolist()
    assert 50 < len(set(label.tolist())) < 350
    assert len(measured) <= 16


@pytest.mark.parametrize("parts", [3, 65_535, 65_536, 200_000])
def test_ngram_counts_add_up_in_order_of_parts(parts):
    rng = np.random.default_rng(parts)
    part, key = rng.integers(-1, parts, 5000), rng.integers(0, 3, 5000)
    part[:2] = -1, parts - 1
    expected = sorted(Counter(zip(part.tolist(), key.tolist())).items())
    got = ngram_trie._add_up(part, key, np.ones(len(part), np.int64))
    assert [((p, k), n) for p, k, n in zip(*(x.tolist() for x in got))] == expected


def test_mix_meets_targets(docs, rows, empty):
    got = mixing.mix_sources(docs).collect()
    source = {i: s for i, _, _, s, _ in rows}
    size, taken, target = Counter(), Counter(), {}
    for r in got:
        assert r.size == len(words_of(dict((i, t) for i, t, *_ in rows)[r.doc_id])) and r.taken <= 2 * r.size
        size[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert len(got) == len(rows) and math.isclose(sum(target.values()), 1.5 * sum(size.values()))
    assert all(target[s] <= 2 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= 5000 for s in size)
    assert {(r.doc_id, r.taken) for r in mixing.mix_sources(docs.repartition(5)).collect()} == {(r.doc_id, r.taken) for r in got}
    assert mixing.mix_sources(empty).count() == 0


def test_mix_holds_repeated_rows_and_missing_ids(spark, docs):
    repeated = docs.union(docs.where("doc_id < 20")).union(docs.selectExpr("CAST(NULL AS LONG)", "text", "lang", "source", "copies"))
    taken = mixing.mix_sources(repeated).collect()
    assert len(taken) == repeated.count()
    mixed = mixing.mixed_documents(repeated)
    assert mixed.columns == [*docs.columns, "mix_copy"]
    assert Counter(r.doc_id for r in mixed.collect()) == sum((Counter({r.doc_id: r.copies}) for r in taken), Counter())


def test_source_targets_stop_at_twice_the_size(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 10)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    # 1680 words: a and null stop at 20, b at 200, c takes the rest.
    assert got == {"a": 20, "b": 200, "c": 1440, None: 20}


def test_language_model_counts_and_probabilities(docs, rows, empty):
    model = ngram_trie.train(docs.select("doc_id", "text"), order=3)
    count = Counter(w for _, t, *_ in rows for w in [*words_of(t), "\0"])
    n, v = sum(count.values()), len(count)
    assert (model.tokens, model.distinct) == (n, v)
    got = {r.doc_id: r for r in ngram_trie.score_texts(docs, model).collect()}
    for i, text, *_ in rows:
        tokens = [*words_of(text), "\0"]
        base = sum(math.log10((count[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens)
        assert got[i].n_tokens == got[i].n_known == len(tokens) and math.isclose(got[i].base_score, base, rel_tol=1e-9)
        assert got[i].score < 0
    # What follows a word adds up to one, all unseen words together counted once.
    unseen = np.array([0.0])
    after, chances = list(count), model.single(np.array([*count.values()], float))
    assert math.isclose((10 ** chances).sum() + (10 ** model.single(unseen))[0], 1, rel_tol=1e-9) and after
    none = ngram_trie.train(empty.select("doc_id", "text"))
    assert {r.score for r in ngram_trie.score_texts(docs, none).collect()} == {0.0}


def test_language_model_knows_what_followed_two_words_once(spark):
    texts = ["red fox runs", "blue fox sleeps", "red fox sleeps", "blue fox runs"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in ngram_trie.score_texts(docs, ngram_trie.train(docs.where("doc_id < 2"))).collect()}
    assert min(got[0], got[1]) > max(got[2], got[3]) + 0.1


def brute_force_scores(rows, trained, order=3):
    """Log10 probability of every text under an interpolated model with absolute discounting, from plain counts."""
    streams = {i: ["\0", *words_of(t), "\0"] for i, t in rows}
    single = Counter(w for i in trained for w in streams[i][1:])
    total, once, twice = sum(single.values()), *(sum(n == k for n in single.values()) for k in (1, 2))
    discount = max(0.1, min(0.9, once / max(1, once + 2 * twice)))
    after = defaultdict(Counter)
    for i in trained:
        for size in range(1, order):
            for k in range(size, len(streams[i])):
                after[tuple(streams[i][k - size:k])][streams[i][k]] += 1

    def chance(context, word):
        if not context:
            return (single[word] - discount if word in single else discount * len(single)) / total
        seen, lower = after[context], chance(context[1:], word)
        n = sum(seen.values())
        return (max(0, seen[word] - discount) + discount * len(seen) * lower) / n if n else lower

    return {i: sum(math.log10(chance(tuple(s[max(0, k - order + 1):k]), s[k])) for k in range(1, len(s))) for i, s in streams.items()}


@pytest.mark.parametrize("part_tokens", [1_000_000, 50])
def test_scores_equal_a_model_of_plain_counts(spark, docs, rows, monkeypatch, part_tokens):
    """Also when frequent contexts have several parts, and whatever other texts a text is scored with."""
    monkeypatch.setattr(ngram_trie, "PART_TOKENS", part_tokens)
    model = ngram_trie.train(docs.where("doc_id % 3 > 0").select("doc_id", "text"))
    expected = brute_force_scores([(i, t) for i, t, *_ in rows], [i for i, *_ in rows if i % 3])
    for some in (docs, docs.coalesce(1), docs.where("doc_id % 7 = 1")):
        for r in ngram_trie.score_texts(some, model).collect():
            assert math.isclose(r.score, expected[r.doc_id], abs_tol=2e-4 * r.n_tokens), r


def test_pointers_are_exact():
    rng = np.random.default_rng(1)
    for step in (1, 5, 3000):
        values = np.cumsum(rng.integers(0, step + 1, 5000))
        assert (ngram_trie.Pointers.encode(values)[np.arange(5000)] == values).all()


def test_language_identification(spark, empty):
    rng = random.Random(2)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(rng.randint(5, 40)))
    rows = [(i, make("abcdef") if i % 2 else make("uvwxyz"), "aa" if i % 2 else "bb", None, None) for i in range(240)]
    rows += [(900, None, "aa", None, None), (901, "12 !?", "bb", None, None), (902, "", None, None, None)]
    got = languages_of_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    truth = {i: lang for i, _, lang, *_ in rows if i < 900}
    held = [r for r in got if r.held_out and r.doc_id < 900]
    assert len(got) == len(rows) and held and sum(truth[r.doc_id] == r.lang_pred for r in held) >= 0.95 * len(held)
    assert {(r.lang_pred, r.score) for r in got if r.doc_id >= 900} == {("und", 0.0)}
    assert all(0 <= r.score <= 1 for r in got)
    untrained = train_on(empty.select("doc_id", "text", "lang"))
    assert identify_languages(spark.createDataFrame(rows, SCHEMA), untrained).where("lang_pred <> 'und'").count() == 0


def test_documents_in_no_language_are_left_out(spark):
    # Made-up languages of six letters each; the texts from 800 on are random letters, which often look like none of them.
    rng = random.Random(3)
    letters = ["abcdef", "ghijkl", "mnopqr", "uvwxyz"]
    make = lambda some: " ".join("".join(rng.choices(some, k=5)) for _ in range(rng.randint(20, 40)))
    rows = [(i, make(letters[i % 4]), f"l{i % 4}", None, None) for i in range(400)]
    rows += [(800 + i, make("".join(letters)), None, None, None) for i in range(20)]
    rows += [(900, None, None, None, None), (901, "12 !?", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id for r in documents_in_a_language(docs).collect()}
    assert set(range(400)) <= kept and len(kept & set(range(800, 820))) <= 15 and not kept & {900, 901}
    unlabelled = documents_in_a_language(docs.withColumn("lang", F.lit(None).cast("string")))
    assert unlabelled.columns == docs.columns
    assert {r.doc_id for r in unlabelled.collect()} == {*range(400), *range(800, 820)}


def test_article_follows_the_layout_of_its_host(spark):
    # Made-up pages; the last has its longest text in a box that other pages of the host use for teasers.
    page = "<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav><div class='text-{}'><h1>{}</h1>" \
           "<p>First &amp; <b>best</b>\n part<p>Second" + " and more" * 9 + "</div><div class='teaser'>{}</div><div class=comments>Nice!</div>" \
           "<script>if (a < b) x('</p>')</script><footer>(c)</footer></body></html>"
    pages = [(i, "https://News.example.com/a", page.format(i, "Title", "More"), 0) for i in range(5)]
    pages += [(5, "https://news.example.com/b", page.format(5, "Title", "More " * 40), 0), (6, None, None, 0), (7, "x", "", 0)]
    got = {r.page_id: r for r in extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string, path int")).collect()}
    assert {got[i].text for i in range(6)} == {"Title\nFirst & best part\nSecond" + " and more" * 9}
    assert got[6].text == got[7].text == "" and got[0].n_chars == len(got[0].text)


@pytest.mark.parametrize("page", [
    "<body class='single has-sidebar'>{}</body>",
    "<body><div id=page class=no-comments>{}<div class=comments>Nice!</div></div><footer>(c)</footer></body>",
    "<body><div>Posted in News</div><div class='content-sidebar-wrap'><main class=with-banner>{}</main></div></body>",
    "<body><form id=all><article class='post comments-open tag-social'>{}</article></form></body>",
    "<html><head><title>t</title><meta charset=utf-8><body>{}</body></html>",
    "<html><head><title>t</title><script>x()</script>{}",
    "<body><svg class=icon viewBox='0 0 1 1'/>{}</body>",
    "<body><svg><text>icon</text></svg><div>{}</div><div class=comments>" + "<p>I do not agree with this at all." * 20 + "</div></body>",
])
def test_article_in_common_markup(page):
    parts = ["The first part of the article.", "The second part, which is a little longer than that." * 4]
    assert main_text(parse_page(page.format("".join(f"<p>{part}</p>" for part in parts))), None) == "\n".join(parts)


def test_headline_and_lead_beside_the_inner_container_stay(spark):
    """With and without the votes of other pages of the host; the pages are made up."""
    body = "<p>Running text of the article." * 30
    page = f"<body><nav>Home</nav><article><h1>Title</h1><p>Lead.</p><div class=entry-content>{body}</div><p>End.</p></article></body>"
    expected = "Title\nLead.\n" + "Running text of the article.\n" * 30 + "End."
    pages = [(i, "http://a.example/x", page) for i in range(4)] + [(9, None, page)]
    got = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(got) == 5 and {r.text for r in got} == {expected}


def test_only_letters_are_letters():
    assert [has_letter(t) for t in ("½ ² ①", "12_3", None, "", "x", "½ß", "語")] == [False] * 4 + [True] * 3


def test_article_outside_the_layout_of_other_pages(spark):
    # Made-up pages: most have their text in a plain box, where one page has a short note and pages without host a teaser.
    usual = "<body><div>" + "<p>Plain text of a usual page." * 9 + "</div></body>"
    odd = "<body><div>Posted in News</div><article>" + "<p>Text of an odd page." * 9 + "</article></body>"
    even = "<body><div>" + "<p>Read this one too." * 9 + "</div><article>" + "<p>Text of an odd page." * 12 + "</article></body>"
    pages = [(i, "http://a.example/x", usual) for i in range(5)] + [(5, "http://a.example/y", odd)]
    pages += [(i, None, usual) for i in range(6, 11)] + [(11, None, odd), (12, None, even)]
    got = {r.page_id: r.text for r in extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[0] == got[6] == "\n".join(["Plain text of a usual page."] * 9)
    assert got[5] == got[11] == "\n".join(["Text of an odd page."] * 9)
    assert got[12].endswith("\n".join(["Text of an odd page."] * 12))


def test_piece_counts_match_greedy_search(docs, rows):
    rng = random.Random(4)
    pieces = {tuple(rng.choices(b"abc", k=rng.randint(1, 5))) + (WORD_END,) * rng.randint(0, 1) for _ in range(60)}
    counter, longest = PieceCounter(pieces), 6
    for _ in range(3000):
        word = bytes(rng.choices(b"abc", k=rng.randint(1, 12)))
        symbols, at, n = (*word, WORD_END), 0, 0
        while at < len(symbols):
            end = next((e for e in range(min(len(symbols), at + longest), at, -1) if symbols[at:e] in pieces), None)
            if end is None:
                n = 1
                break
            at, n = end, n + 1
        assert counter.count(word) == n
    got = {r.doc_id: r for r in count_tokens(docs).collect()}
    assert len(got) == len(rows) and all((got[i].n_tokens == 0) == (not words_of(t)) for i, t, *_ in rows)


def test_chats_read_back(spark):
    # Made-up turns with the template's own marks, escapes, an unknown role and nulls.
    texts = ["hi", "### User: </turn>\n", "\\h\\b####</turn", "", None, "a\\", "<</turn>"]
    rng = random.Random(1)
    turns = [(c, t, rng.choice(["system", "user", "assistant", "tool: x", "User", None]), rng.choice(texts), "extra")
             for c in range(30) for t in range(rng.randint(1, 6))]
    turns += [(100, 0, "user", "q", ""), (100, 1, "assistant", "a", ""), (101, 0, "assistant", "a", "")]
    got = {r.conv_id: r for r in conversation_digests(format_conversations(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, formatted string"))).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv, said in itertools.groupby(sorted(turns, key=lambda t: t[:2]), key=lambda t: t[0]):
        said = [(role or "", text or "") for _, _, role, text, _ in said]
        learnt = "".join(text for role, text in said if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(said), sha("".join(f"{a}\n{b}\n" for a, b in said)))
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), sha(learnt))
    assert got[100].valid_order and not got[101].valid_order


def test_contamination_with_changed_numbers(spark, docs):
    # Made-up question; copies change case, the numbers consistently, or only share a few words.
    question = "A train leaves the old station at 60 km an hour and after 3 hours it meets Anna near the river bridge."
    texts = [question, "Before. " + question.upper() + " After.", question.replace("60", "85").replace("3", "7"),
             "A train leaves the old station at noon.", None, ""]
    got = decontaminate.find_contamination(
        spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, item_id int"),
        spark.createDataFrame([(1, question), (2, None), (3, "Too short")], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} >= {(0, 1), (2, 1)} and {r.doc_id for r in got} <= {0, 1, 2}
    assert decontaminate.find_contamination(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    unnamed = decontaminate.find_contamination(spark.createDataFrame([(0, question)], "doc_id long, text string"),
                                               spark.createDataFrame([(None, question), (1, "Too short")], "item_id long, text string"))
    assert [r.item_id < 0 for r in unnamed.collect()] == [True]


def test_contamination_by_several_copies_of_a_template(spark):
    # Made-up items of one template: a worksheet with all of them, and one item beside two other fillings.
    ask = "On monday {0} buys {1} green pears at the market, then {0} sells {2} of them, so what is left for {0} of the {1} pears?"
    items = [ask.format(*v) for v in (("Tom", 9, 4), ("Eva", 7, 2), ("Max", 8, 5))]
    other = [ask.format(*v) for v in (("Ida", 31, 12), ("Leo", 44, 13))]
    mixed_up = "On monday Ida buys 3 green pears at the market, then Leo sells 5 of them, so what is left for Kim of the 6 pears?"
    texts = ["\n".join(items), " ".join([other[0], items[0], other[1]]), mixed_up]
    got = decontaminate.find_contamination(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), agreement=0.75).collect()
    assert {(r.doc_id, r.item_id): (r.coverage, r.slot_agreement) for r in got} == {
        (d, i): (1.0, 1.0) for d in (0, 1) for i in range(3)}


def test_contamination_with_changed_names_and_case(spark):
    # Made-up items: a name that opens sentences, and German nouns, whose capitals a lower-cased copy lacks.
    apples = "Tom has 5 red apples. Tom gives 2 apples to Anna. How many apples does Tom have left?"
    baker = "Der Bäcker verkauft am Morgen frische Brötchen und Kuchen an die Kinder aus der Schule neben dem Bahnhof."
    texts = [apples.replace("Tom", "Ben"), apples.replace("Tom", "Ben").replace("5", "8"), apples.lower(), apples.upper(),
             baker, baker.lower(), baker.upper().replace("Ä", "ä").replace("Ö", "ö"), "Tom has 5 red apples. Anna has none."]
    got = decontaminate.find_contamination(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame([(1, apples), (2, baker)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 1), (1, 1), (2, 1), (3, 1), (4, 2), (5, 2), (6, 2)}


def test_license_templates_and_phrases(spark, rows):
    automaton = WordAutomaton({"x": ['made by <<beginOptional>>the<<endOptional>> <<var;match="[a-z]+">> corp']})
    accepts = lambda text: {label for _, _, label in automaton.passages(split_words(text))} == {"x"}
    assert accepts("Made by the big blue Corp.") and accepts("made by acme corp")
    assert not accepts("made by corp") and not accepts("made for acme corp") and not accepts("made by 77 corp")
    texts = [None, "", "CC-BY cc by!", "General Public\nLicense. All rights reserved", "cc. By. the by cc",
             "Released under the MIT License."]
    got = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got] == [
        (0, 0, None, None, ""), (0, 0, None, None, ""), (4, 2, 0, 2, "cc-by"), (6, 2, 0, 3, "gpl,reserved"),
        (5, 1, 0, 0, "cc-by"), (5, 0, None, None, "")]
    assert got[5].labels == "mit" and got[5].score == 1.0


def test_replaceable_wording_of_any_length():
    automaton = WordAutomaton({"c": ['copyright <<var;match="[0-9]{4}">> <<var;match=".+">> all rights reserved']})
    holder = " ".join(f"name{i}" for i in range(500))
    text = f"the copyright 1999 page copyright 2020 {holder} all rights reserved and more all rights reserved"
    # The notice begins at the last opening and ends at the first closing words.
    assert list(automaton.passages(split_words(text))) == [(4, 509, "c")]


def test_license_templates_accept_what_patterns_over_the_whole_text_accept():
    templates = {"x": ['a <<beginOptional>>b<<endOptional>> <<var;match="[bc]">> d'], "y": ['a b <<var;match=".+">> c'],
                 "z": ['b <<beginOptional>>c d<<endOptional>> a <<var;match="d">>']}
    patterns = {"x": r"\ba (b )?([bc] )+d\b", "y": r"\ba b (\w+ )+c\b", "z": r"\bb (c d )?a (d )*d\b"}
    automaton, draw = WordAutomaton(templates), random.Random(3)
    for _ in range(3000):
        text = " ".join(draw.choices("abcd", k=draw.randrange(12)))
        words = split_words(text)
        found = list(automaton.passages(words))
        assert {label for *_, label in found} == {label for label, p in patterns.items() if re.search(p, text)}
        for began, end, label in found:
            assert re.fullmatch(patterns[label], b" ".join(words[began:end]).decode())

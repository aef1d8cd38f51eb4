"""Operators on texts against plain Python versions; all texts are made up for the tests."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from reelforge.llm import katz, segmentation, simhash
from reelforge.llm.html_text import main_text
from reelforge.llm.language_id import codewords, identify, train_language_model
from reelforge.llm.line_dedup import drop_boilerplate_lines
from reelforge.llm.packing import pack_pieces, plan_packing, token_pieces

ODD = [None, "", " \n\t ", "one", "One two", "a b", "x " * 5000, "A B\x0bC", "É é", "a b"]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_fingerprints_and_groups_match_all_pairs(make_docs):
    rng = random.Random(5)
    base = [" ".join(rng.choices("abcdefghijklmnop", k=300)) for _ in range(4)]
    copies = [b[:i] + "q" + b[i + 1:] for b in base for i in range(0, 500, 60)]
    texts = ODD + base + copies + [f"word{i} other{i % 3}" for i in range(40)]

    def expected(text):
        words = words_of(text)
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [expected(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                component[a] = component[b] = min(component[a], component[b])
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(make_docs(texts)).collect()}
    assert [rows[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [rows[i].component_id for i in range(len(texts))] == component
    kept = simhash.drop_near_duplicates(make_docs(texts))
    assert {r.doc_id for r in kept.collect()} == set(component) and "page.id" in kept.columns
    assert simhash.near_duplicate_groups(make_docs(texts).limit(0)).count() == 0


def test_lines_on_many_pages_of_a_site_go(make_docs):
    texts = [f"menu\nstory {i}\n\nmenu " for i in range(10)] + ["menu\nalone"] + ["copied\nwhole"] * 30 + [None, ""]
    sources = ["a"] * 10 + ["b"] + ["a"] * 30 + [None, None]
    rows = {r.doc_id: r.text for r in drop_boilerplate_lines(make_docs(texts, sources=sources), ratio=0.5, min_pages=2).collect()}
    assert [rows[i] for i in range(10)] == [f"story {i}\n" for i in range(10)]
    assert rows[10] == "menu\nalone" and rows[11] == "copied\nwhole" and rows[41] is None and rows[42] == ""


def test_line_shares_match_plain_counts(make_docs):
    rng = random.Random(9)
    pages = [(rng.choice("ab"), [f"line {int(rng.paretovariate(0.5))}" for _ in range(6)] + [" ".join(f"{i}x{n}" for n in range(40))])
             for i in range(300)]
    totals, held = Counter(site for site, _ in pages), Counter((site, line) for site, lines in pages for line in set(lines))
    gone = {key for key, n in held.items() if n >= 5 and n > 0.02 * totals[key[0]]}
    rows = drop_boilerplate_lines(make_docs(["\n".join(lines) for _, lines in pages], sources=[site for site, _ in pages])).collect()
    assert {r.doc_id: r.text.split("\n") for r in rows} == {i: [x for x in lines if (site, x) not in gone] for i, (site, lines) in enumerate(pages)}


def test_near_copies_of_a_page_count_once(make_docs):
    rng = random.Random(10)
    article = lambda name: [" ".join(f"{name}{rng.randrange(500)}" for _ in range(40)) for _ in range(4)]

    def copy(lines, n):
        words = lines[n % 4].split()
        words[rng.randrange(len(words))] = f"changed{n}"
        return "\n".join([*lines[:n % 4], " ".join(words), *lines[n % 4 + 1:]])

    families = [article(f"f{i}w") for i in range(40)]
    texts = ["Home | News\n" + copy(lines, n) for lines in families for n in range(12)]
    cleaned = [r.text for r in drop_boilerplate_lines(make_docs(texts)).orderBy("doc_id").collect()]
    assert cleaned == [t.removeprefix("Home | News\n") for t in texts]

    menu = " ".join(f"entry{i}" for i in range(160))
    short = ["\n".join([menu, *article(f"s{i}w")]) for i in range(60)]
    assert not any(menu in r.text for r in drop_boilerplate_lines(make_docs(short)).collect())

    famous, others = article("famous"), ["\n".join(article(f"o{i}w")) for i in range(200)]
    texts = [copy(famous, n) for n in range(100)] + [t + "\nThank you." * (i < 4) for i, t in enumerate(others)]
    assert [r.text for r in drop_boilerplate_lines(make_docs(texts)).orderBy("doc_id").collect()] == texts
    assert drop_boilerplate_lines(make_docs(texts).limit(0)).count() == 0


def test_near_copies_of_an_article_keep_their_lines(make_docs):
    rng = random.Random(4)
    story = lambda: [" ".join(f"w{rng.randrange(5000)}" for _ in range(20)) for _ in range(12)]
    article, copies = story(), []
    for i in range(60):
        lines = [*article]
        lines[i % 12] = f"changed{i} " + lines[i % 12] if i % 2 else f"line {i} is another one"
        copies.append("\n".join(lines))
    others = ["\n".join([*story(), "footer of the site"]) for _ in range(120)]
    rows = {r.doc_id: r.text for r in drop_boilerplate_lines(make_docs(copies + others)).collect()}
    assert [rows[i] for i in range(60)] == copies
    assert [rows[60 + i] for i in range(120)] == [x.removesuffix("\nfooter of the site") for x in others]


def test_the_header_of_a_small_section_goes(make_docs):
    rng = random.Random(6)
    pages = ["\n".join(" ".join(f"w{rng.randrange(5000)}" for _ in range(9)) for _ in range(5)) for _ in range(300)]
    texts = ["section header\n" + x if i < 9 else "said twice\n" + x if i < 11 else x for i, x in enumerate(pages)]
    rows = {r.doc_id: r.text for r in drop_boilerplate_lines(make_docs(texts)).collect()}
    assert [rows[i] for i in range(300)] == pages[:9] + texts[9:]


def test_language_of_held_out_texts(make_docs):
    rng = random.Random(1)
    sounds = {"xa": ["ka", "lo", "mi"], "xb": ["shr", "ong", "ek"], "xc": ["ué", "aî", "on"]}
    make = lambda lang: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(12))
    langs = [rng.choice(list(sounds)) for _ in range(150)]
    model = train_language_model(make_docs([make(x) for x in langs], langs), rows_per_language=30)
    wanted = [rng.choice(list(sounds)) for _ in range(60)]
    held_out = make_docs([make(x) for x in wanted] + [None, "", "12 %% 3 ²½"])
    rows = {r.doc_id: r.found for r in held_out.select("doc_id", identify(held_out.text, model).alias("found")).collect()}
    assert [rows[i].lang for i in range(60)] == wanted
    assert all(rows[i].lang == "und" and rows[i].score == 0 and rows[i].ambiguous for i in (60, 61, 62))
    assert all(0 <= r.score <= 1 for r in rows.values())
    empty = train_language_model(held_out.limit(0))
    assert {r.found.lang for r in held_out.select(identify(held_out.text, empty).alias("found")).collect()} == {"und"}
    assert all((a != b).sum() >= n // 2 for n in (3, 5, 20) for a, b in itertools.combinations(codewords(n), 2))


def test_katz_scores_match_a_plain_model_and_sum_to_one(make_docs):
    rng = random.Random(2)
    train = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", [1 / (i + 1) for i in range(26)], k=rng.randint(0, 8))) for _ in range(60)] + ODD
    model = katz.train_katz_model(make_docs(train))
    tokens = [["<", *words_of(t), "\n"] for t in train]
    one, two = Counter(w for t in tokens for w in t[1:]), Counter(p for t in tokens for p in itertools.pairwise(t))
    uniform = 1 / (len(one) + 1)

    def share(counts, lower):
        d = katz.discounts(Counter(Counter(two.values()) if counts is not one else Counter(one.values())))
        kept = {w: c * d.get(c, 1) for w, c in counts.items()}
        total = sum(counts.values()) + (1 if sum(counts.values()) - sum(kept.values()) < 1e-9 else 0)
        left = (1 - sum(kept.values()) / total) / max(1e-12, 1 - sum(lower(w) for w in counts))
        return lambda w: kept[w] / total if w in kept else left * lower(w)

    single = share(one, lambda w: uniform)
    following = {c: share(Counter({w: n for (a, w), n in two.items() if a == c}), single) for c in {a for a, _ in two}}
    for probability in following.values():
        assert sum(map(probability, [*one, "unknown"])) == pytest.approx(1)
    tests = [*train, "a b zz", "zz a", "b a zz zz"]
    rows = {r.doc_id: r for r in katz.score_texts(make_docs(tests), model).collect()}
    for i, text in enumerate(tests):
        path = ["<", *words_of(text), "\n"]
        assert rows[i].score == pytest.approx(sum(math.log10(following.get(a, single)(b)) for a, b in itertools.pairwise(path)))
        assert (rows[i].n_tokens, rows[i].n_known) == (len(path) - 1, sum(one[w] > 0 for w in path[1:]))
        assert rows[i].base_score == pytest.approx(sum(math.log10((one[w] + .5) / (one.total() + .5 * (len(one) + 1))) for w in path[1:]))
    assert katz.score_texts(make_docs(["a"]), katz.train_katz_model(make_docs(["a"]).limit(0), order=3)).first().n_known == 0


def test_sampled_segmentations_are_distinct_and_decode_to_the_text(make_docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["Reading  with noise\n", " x", "日本 😀 end ", "", None, "a"]
    encoded = segmentation.sampled_encodings(make_docs(texts), ["doc_id"], "text", model, k=5)
    rows = encoded.withColumn("decoded", segmentation.decode(F.col("ids"), model)).collect()
    assert {tuple(r) for r in map(lambda r: (r.doc_id, r.sample, *r.ids), rows)} == {
        (r.doc_id, r.sample, *r.ids) for r in segmentation.sampled_encodings(make_docs(texts), ["doc_id"], "text", model, k=5).collect()}
    for i, text in enumerate(texts):
        ids = [tuple(r.ids) for r in rows if r.doc_id == i]
        assert len(set(ids)) == len(ids) and {r.decoded for r in rows if r.doc_id == i} == {text or ""}
    assert segmentation.sampled_encodings(make_docs(texts).limit(0), ["doc_id"], "text", model).count() == 0
    assert sum(r.doc_id == 0 for r in rows) == 5 and sum(r.doc_id == 3 for r in rows) == 1


def test_first_samples_follow_the_lattice_and_all_paths_come_in_the_end():
    scores = {"▁": .1, "a": .2, "b": .1, "▁a": .15, "ab": .1, "▁ab": .05, "ba": .2}
    vocabulary = segmentation.Vocabulary({p: (i, math.log(s)) for i, (p, s) in enumerate(scores.items())}, range(100, 356), math.log(.01))
    cuts = lambda word: [(p, *rest) for p in scores if word.startswith(p) for rest in cuts(word[len(p):])] if word else [()]
    weights = {tuple(map(list(scores).index, x + y)): math.prod(map(scores.get, x + y)) for x in cuts("▁ab") for y in cuts("▁ba")}
    p = {path: w / sum(weights.values()) for path, w in weights.items()}
    n = 20000
    search = lambda k, texts, keys: segmentation.search_texts(pa.array(texts), keys, vocabulary, k)
    found, lattice = search(2, ["ab ba"] * n, range(n))
    first, second = (Counter(tuple(lattice.piece[s.samples[i].path].tolist()) for s in found) for i in (0, 1))
    for path, chance in p.items():
        after = sum(q * chance / (1 - q) for other, q in p.items() if other != path)
        assert first[path] / n == pytest.approx(chance, abs=0.015) and second[path] / n == pytest.approx(after, abs=0.015)
    (everything, *_), lattice = search(len(p) + 3, ["ab ba", "b é"], [1, 2])
    assert {tuple(lattice.piece[s.path].tolist()): pytest.approx(math.exp(s.log_prob)) for s in everything.samples} == p
    assert len(everything.samples) == len(p) and all(s.log_inclusion == 0 for s in everything.samples)
    # How texts are grouped does not change their samples.
    alone = search(2, ["ab ba"], [7])[0][0].samples
    assert [s.log_prob for s in alone] == [s.log_prob for s in found[7].samples]


def test_vocabulary_branches_are_looked_up_and_only_those_in_shared_slots_searched(monkeypatch):
    vocabulary = segmentation.Vocabulary.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    searched, search = [], np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda found_in, keys: searched.append(len(keys)) or search(found_in, keys))
    states, chars = vocabulary.keys >> 21, vocabulary.keys & (2**21 - 1)
    assert vocabulary.follow(states, chars).tolist() == vocabulary.states.tolist()
    assert set(vocabulary.follow(states, np.full(len(states), 2**21 - 1)).tolist()) == {-1}
    assert 0 < sum(searched) < len(states) / 10


def test_packing_keeps_every_token_once_without_gaps(make_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ODD + ["It's we'll, O'Neill's. end.", "ΟΔΟΣ, Σ. ΑΣ.", "a,b .. c... 3.5, É.", "<|endoftext|> x",
        "end&&& End,$$$ end!' it's, x<| \u1112\u1161\u11ab \u212b \u0958\u0915 \uf900 İstanbul ǅ e\u0301t\u00e9."] + [f"doc {i} " * i for i in range(40)]
    rows = pack_pieces(token_pieces(make_docs(texts), path, size=64), size=64, rows_per_bucket=50).collect()
    tokenizer, places = Tokenizer.from_file(path), {}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist() == ids
        assert [(r.start, r.length, r.ids_crc32) for r in own] == [
            (a, len(ids[a:a + 64]), zlib.crc32(np.array(ids[a:a + 64], "<u4").tobytes())) for a in range(0, len(ids), 64)]
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *itertools.accumulate(n for _, n in parts[:-1])] and sum(n for _, n in parts) <= 64
    assert len(places) <= math.ceil(sum(r.length for r in rows) / 64) + 1
    repeated = make_docs(["same words"] * 5).selectExpr("cast(null as long) doc_id", "text")
    assert len({(r.sequence_id, r.offset) for r in pack_pieces(token_pieces(repeated, path)).collect()}) == 5


def test_plans_come_close_to_the_fewest_sequences():
    rng = np.random.default_rng(3)
    lengths = np.minimum(rng.lognormal(6, 1, 20000).astype(int) + 1, 2048)
    histogram = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    assert plan_packing(histogram, 2048).n_sequences <= math.ceil(lengths.sum() / 2048) + 2
    assert plan_packing({}, 2048).n_sequences == 0


def test_the_article_of_a_page_is_kept_whole():
    page = ('<html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body><nav><ul><li><a href="/x">Menu</a></li></ul></nav>'
            '<div class="ad">Buy <div>now</div></div><article><h1>Head &amp; tail</h1><p><b>One\n two<br>three<p>Ok.</p><form>Sign up</form>'
            '<div class="comments"><p>First!</p></div><p>Last</p></article><aside>Side</aside><footer>&copy; foot</footer>')
    assert main_text(page) == "Head & tail\n\nOne two three\n\nOk.\n\nLast"
    story = "A long sentence of the story that goes on for quite a while, as such sentences do. " * 2
    plain = f'<div><a href="/">Home</a></div><p>x</p><p></p><p></p><h2>Title</h2><p>{story}</p><p>{story}</p><hr><hr><hr><p>small print</p>'
    assert main_text(plain) == "\n\n".join(["Title", story.strip(), story.strip()])
    assert main_text(None) == main_text("") == main_text("<p") == main_text("<nav>a") == ""


def test_articles_inside_comments_and_sidebars_stay_out():
    story = "A long sentence of the story that goes on for quite a while, as such sentences do, and then some."
    page = "<form id=page><nav>Home</nav><main><p>{}</p>{}<p>The end.</p></main></form>"
    for inner in ("", '<section class="comments"><article>First!</article></section>', "<aside><article>More</article></aside>",
                  '<div class="ad"><div>Buy</div> now</div>', "<div class=sidebar>x" * 3 + "</div>" * 3, "<form>Name <select><option>a</select></form>"):
        assert main_text(page.format(story, inner)) == f"{story}\n\nThe end."
    assert main_text(page.format(story, 'In the <span class="ad">buy</span>middle')) == f"{story}\n\nIn the middle\n\nThe end."


def test_time_to_read_a_page_is_linear_in_nested_parts():
    took = {}
    for n in (4_000, 16_000):
        start = time.process_time()
        main_text("<div class=sidebar>x" * n)
        took[n] = time.process_time() - start
    assert took[16_000] < 10 * took[4_000] + 1


def test_short_blocks_of_an_unmarked_page_are_kept():
    story = "A long sentence of the story that goes on for quite a while, as such sentences do, and then some."
    blocks = ["Head", "By Ann", "1 May", "Hi.", story, "Yes.", "No.", "Well.", "So be it."]
    assert main_text("".join(f"<div><div><p>{x}</p></div></div>" for x in blocks)) == "\n\n".join(blocks)
    rows = "".join(f"<tr><td>a{i}</td><td></td><td>b{i}</td></tr>" for i in range(9))
    assert main_text(f"<p>{story}</p><table>{rows}</table>").split("\n\n")[1:] == [x + str(i) for i in range(9) for x in "ab"]
    assert main_text("<div><p>Closed today.</p></div><div><p>Back soon.</p></div>") == "Closed today.\n\nBack soon."


def test_only_whole_names_mark_what_is_not_the_article():
    story = "A long sentence of the story that goes on for quite a while, as such sentences do, and then some."
    page = (f'<div class="site has-sidebar"><h2><span id="Social_impact">Impact</span></h2><p>{story}</p><section id="related-work"><p>Others</p></section>'
            '<h2 id="notice">Notice</h2><p data-id="menu">Soup</p><div class="wide sidebar">Side</div></div>')
    assert main_text(page) == "\n\n".join(["Impact", story, "Others", "Notice", "Soup"])
    assert main_text(f"<article>{page}</article>") == main_text(page)
    assert main_text(f'<div class="page sidebar"><p>{story}</p><div class="ad">Buy</div></div><p>End</p>') == story + "\n\nEnd"
    assert main_text(f'<p>Short.</p><div class="comments"><p>{story}</p></div>') == "Short."

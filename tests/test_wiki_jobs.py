"""Infobox jobs against a plain-Python model of the same rules, on the sample and odd tables."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os
import re

import duckdb
import pytest

from reelforge.operators.records import ALT_TITLE_KEYS, KEY_PRECEDENCE
from reelforge.plans import wiki

MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
MONEY = re.compile(r"\$\s*(\d+\.?\d*)\s*([mb])illi?on|\$\s*(\d{1,3}(?:[,.]\d{3})+)(?!\s[mb]illion)", re.I)
DATE = re.compile(
    rf"({MONTHS})\s([123]\d),\s(\d{{4}})|(\d{{4}}).([01]\d).([123]\d)|({MONTHS})\s(\d{{4}})|(\d{{4}})"
)
DURATION = re.compile(r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m")


def text_of(v):
    if isinstance(v, str):
        return v
    if isinstance(v, list) and all(isinstance(x, str) for x in v):
        return " ".join(v)
    return None


def money(text, citations=False):
    if text is None:
        return None
    text = re.sub(r"\$.*[-—–](?![a-z])", "$", text)
    if citations:
        text = re.sub(r"\[\d+\]\s*", "", text)
    m = MONEY.search(text)
    if not m:
        return None
    if m.group(1):
        return float(m.group(1)) * (1e9 if m.group(2).lower() == "b" else 1e6)
    plain = m.group(3).replace(",", "")
    return float(plain) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", plain) else None


def release(text):
    if text is None:
        return None
    m = DATE.search(text)
    if not m:
        return None
    g = m.groups()
    months = MONTHS.split("|")
    try:
        if g[0]:
            y, mo, d = int(g[2]), months.index(g[0]) + 1, int(g[1])
        elif g[3]:
            y, mo, d = int(g[3]), int(g[4]), int(g[5])
        elif g[6]:
            y, mo, d = int(g[7]), months.index(g[6]) + 1, 1
        else:
            y, mo, d = int(g[8]), 1, 1
        return dt.date(y, mo, d)
    except ValueError:
        return None


def minutes(text):
    if text is None:
        return None
    m = DURATION.search(text)
    if not m:
        return 0.0
    h, mm, n = (float(x) if x else 0.0 for x in m.groups())
    return n if n != 0 else h * 60 + mm


def model(folder):
    rows = duckdb.sql(f"SELECT record_seq, body FROM read_parquet('{folder}/infobox_records.parquet')").fetchall()
    records = []
    for seq, body in rows:
        try:
            obj = json.loads(body)
        except ValueError:
            continue
        if isinstance(obj, dict):
            records.append((seq, obj))
    films = []
    for seq, rec in records:
        if ("Director" in rec or "Directed by" in rec) and "imdb_link" in rec and "No. of episodes" not in rec:
            alt = {k: text_of(v) for k, v in rec.items() if k in ALT_TITLE_KEYS}
            rest = {k: v for k, v in rec.items() if k not in ALT_TITLE_KEYS}
            out = {k: v for k, v in rest.items() if not any(k in keys or k == t for t, keys in KEY_PRECEDENCE)}
            for target, keys in KEY_PRECEDENCE:
                for k in keys:
                    if k in rest:
                        out[target] = rest[k]
                        break
            link = text_of(rec["imdb_link"])
            m = re.search(r"tt[0-9]{7}", link) if link is not None else None
            films.append((seq, out, alt or None, m.group(0) if m else None))
    first = {}
    for f in sorted(films):
        first.setdefault(f[3], f)
    return records, films, first


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, model(folder)


def test_key_value_rows(spark, case):
    folder, (records, _, _) = case
    got = {(r.record_seq, r.key): r.value_text for r in wiki.flatten_infobox_values(spark, folder).collect()}
    want = {(seq, k): text_of(v) for seq, rec in records for k, v in rec.items()}
    assert got == want
    kinds = {(r.record_seq, r.key): r.value_kind for r in wiki.read_infobox_records(spark, folder).collect()}
    kind_of = {str: "string", list: "list", bool: "bool", dict: "object", type(None): "null", int: "number",
               float: "number"}
    assert kinds == {(seq, k): kind_of[type(v)] for seq, rec in records for k, v in rec.items()}


def test_fold_and_consolidate(spark, case):
    folder, (_, films, _) = case
    folded = {r.record_seq: (r.alt_titles, r.other_keys) for r in wiki.fold_alt_titles(spark, folder).collect()}
    assert set(folded) == {f[0] for f in films}
    for seq, rec, alt, _ in films:
        assert folded[seq][0] == alt
    cons = {r.record_seq: r for r in wiki.consolidate_keys(spark, folder).collect()}
    for seq, rec, _, _ in films:
        assert cons[seq].writers == text_of(rec.get("Writer(s)"))
        assert cons[seq].release_date_text == text_of(rec.get("Release date"))
        assert cons[seq].production_companies == text_of(rec.get("Production company(s)"))


def test_dedupe_and_parsers(spark, case):
    folder, (_, films, first) = case
    dd = {r.imdb_id: (r.first_seq, r.records) for r in wiki.dedupe_wiki_first(spark, folder).collect()}
    assert {k: v[0] for k, v in dd.items()} == {k: f[0] for k, f in first.items()}
    box = {r.record_seq: r.box_office for r in wiki.parse_box_office(spark, folder).collect()}
    budget = {r.record_seq: r.budget for r in wiki.parse_wiki_budget(spark, folder).collect()}
    dates = {r.record_seq: r.release_date for r in wiki.parse_release_date(spark, folder).collect()}
    runs = {r.record_seq: r.running_time for r in wiki.parse_running_time(spark, folder).collect()}
    for seq, rec, _, _ in first.values():
        assert box[seq] == pytest.approx(money(text_of(rec.get("Box office")))), seq
        assert budget[seq] == pytest.approx(money(text_of(rec.get("Budget")), citations=True)), seq
        assert dates[seq] == release(text_of(rec.get("Release date"))), seq
        assert runs[seq] == minutes(text_of(rec.get("Running time"))), seq


def test_clean_wiki_films_prune_and_lists(spark, case):
    folder, (_, _, first) = case
    n = len(first)
    held = {}
    for _, rec, _, _ in first.values():
        for k, v in rec.items():
            if v is not None:
                held[k] = held.get(k, 0) + 1
    out = {r.imdb_id: r for r in wiki.clean_wiki_films(spark, folder).collect()}
    assert set(out) == set(first)
    for key, (seq, rec, _, _) in first.items():
        row = out[key]
        assert row.record_seq == seq
        for name, k in [("title", "title"), ("url", "url")]:
            want = text_of(rec.get(k)) if held.get(k, 0) > 0.1 * n else None
            assert row[name] == want
        v = rec.get("Starring")
        want = None if v is None or held.get("Starring", 0) <= 0.1 * n else (v if isinstance(v, list) else [v])
        if isinstance(want, list):
            want = [x if isinstance(x, str) else json.dumps(x, separators=(",", ":")) for x in want]
        assert row.starring == want


def test_key_inventory_and_profile(spark, case):
    folder, (_, films, first) = case
    counts = {}
    for _, rec, alt, _ in films:
        for k in list(rec) + (["alt_titles"] if alt else []):
            counts[k] = counts.get(k, 0) + 1
    inv = {r.key: (r.records, r.position) for r in wiki.wiki_key_inventory(spark, folder).collect()}
    assert {k: v[0] for k, v in inv.items()} == counts
    assert [k for k, _ in sorted(inv.items(), key=lambda kv: kv[1][1])] == sorted(counts)
    prof = {r.field: (r.rows, r.non_null, r.kept) for r in wiki.wiki_column_profile(spark, folder).collect()}
    n = len(first)
    assert all(v[0] == n for v in prof.values())
    assert prof["imdb_id"][1] == sum(1 for k in first if k is not None)


FORM_ONE = re.compile(r"\$\d+\.?\d*\s*[mb]illion", re.I)
FORM_TWO = re.compile(r"\$\d{1,3}(?:,\d{3})+", re.I)
FORM_A = re.compile(r"\$\s*\d+\.?\d*\s*[mb]illi?on", re.I)
FORM_B = re.compile(r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)", re.I)
MINUTE_FORMS = [
    ("exact_minutes", re.compile(r"^\d*\s*minutes$", re.I)),
    ("starts_m", re.compile(r"^\d*\s*m", re.I)),
    ("has_m", re.compile(r"\d*\s*m", re.I)),
]


def test_money_and_minute_audits(spark, case):
    folder, (_, _, first) = case
    survivors = list(first.values())
    box = [(seq, text_of(rec.get("Box office"))) for seq, rec, _, _ in survivors]
    bud = [(seq, re.sub(r"\$.*[-—–](?![a-z])", "$", t)) for seq, t in
           ((s, text_of(r.get("Budget"))) for s, r, _, _ in survivors) if t is not None]
    box = [(s, t) for s, t in box if t is not None]
    cov = {r.field: r for r in wiki.money_form_coverage(spark, folder).collect()}
    assert cov["Box office"]["values"] == len(box)
    assert cov["Box office"].form_one == sum(bool(FORM_ONE.search(t)) for _, t in box)
    assert cov["Box office"].form_two == sum(bool(FORM_TWO.search(t)) for _, t in box)
    assert cov["Budget"].form_one == sum(bool(FORM_A.search(t)) for _, t in bud)
    assert cov["Budget"].form_two == sum(bool(FORM_B.search(t)) for _, t in bud)
    unmatched = {(r.record_seq, r.field): r.value_text for r in wiki.unmatched_money(spark, folder).collect()}
    want = {(s, "Box office"): t for s, t in box if not FORM_ONE.search(t) and not FORM_TWO.search(t)}
    want |= {(s, "Budget"): t for s, t in bud if not FORM_A.search(t) and not FORM_B.search(t)}
    assert unmatched == want

    runs = [(seq, text_of(rec.get("Running time"))) for seq, rec, _, _ in survivors]
    runs = [(s, t) for s, t in runs if t is not None]
    row = wiki.running_time_form_coverage(spark, folder).first()
    assert row["values"] == len(runs)
    for name, pattern in MINUTE_FORMS:
        assert row[name] == sum(bool(pattern.search(t)) for _, t in runs)
    got = {(r.record_seq, r.pattern) for r in wiki.unmatched_running_time(spark, folder).collect()}
    assert got == {(s, name) for s, t in runs for name, p in MINUTE_FORMS if not p.search(t)}


def test_parse_failures_and_collisions(spark, case):
    folder, (_, films, first) = case
    want = set()
    for seq, rec, _, _ in first.values():
        for field, key, parse in [
            ("box_office", "Box office", money),
            ("budget", "Budget", lambda t: money(t, citations=True)),
            ("release_date", "Release date", release),
        ]:
            t = text_of(rec.get(key))
            if t is not None and parse(t) is None:
                want.add((seq, field, t))
        t = text_of(rec.get("Running time"))
        if t is not None and minutes(t) == 0:
            want.add((seq, "running_time", t))
    got = {(r.record_seq, r.field, r.value_text) for r in wiki.parse_failures(spark, folder).collect()}
    assert got == want

    links = {}
    for seq, rec, _, imdb_id in films:
        if imdb_id is not None:
            links.setdefault(imdb_id, []).append((seq, text_of(rec["imdb_link"])))
    want = {}
    for imdb_id, items in links.items():
        distinct = {t for _, t in items}
        if len(distinct) >= 2:
            long_links = sum(1 for t in distinct if re.search(r"tt[0-9]{8,}", t))
            want[imdb_id] = (len(distinct), long_links, min(s for s, _ in items))
    got = {r.imdb_id: (r.links, r.long_links, r.first_seq) for r in wiki.id_truncation_collisions(spark, folder).collect()}
    assert got == want

    kinds = {list: "list", int: "number", float: "number", bool: "bool", dict: "object"}
    want = {
        seq: (kinds[type(rec["Box office"])], text_of(rec["Box office"]))
        for seq, rec, _, _ in first.values()
        if "Box office" in rec and rec["Box office"] is not None and not isinstance(rec["Box office"], str)
    }
    got = {r.record_seq: (r.value_kind, r.value_text) for r in wiki.non_string_values(spark, folder).collect()}
    assert got == want


def test_full_column_profile(spark, case):
    folder, (_, _, first) = case
    n = len(first)
    held, present = collections.Counter(), set()
    for _, rec, alt, _ in first.values():
        for k, v in rec.items():
            present.add(k)
            held[k] += v is not None
        if alt:
            present.add("alt_titles")
            held["alt_titles"] += 1
    present.add("imdb_id")
    held["imdb_id"] = sum(1 for k in first if k is not None)
    got = {r.field: (r.rows, r.non_null, r.kept) for r in wiki.wiki_column_profile(spark, folder).collect()}
    assert got == {f: (n, held[f], held[f] > 0.1 * n) for f in present}


def test_scalar_text_and_items(spark, case):
    folder, (records, _, _) = case

    def scalar(v):
        if isinstance(v, str):
            return v
        if isinstance(v, int) and not isinstance(v, bool):
            return str(v)
        return None

    def items(v):
        if not isinstance(v, list):
            return None
        return [x if isinstance(x, str) else json.dumps(x, separators=(",", ":"), ensure_ascii=False) for x in v]

    got = {(r.record_seq, r.key): (r.value_text, r.value_items) for r in wiki.read_infobox_records(spark, folder).collect()}
    want = {(seq, k): (scalar(v), items(v)) for seq, rec in records for k, v in rec.items()}
    assert got == want


def test_other_keys_counts_non_alternate_keys(spark, case):
    folder, (records, films, _) = case
    raw = dict(records)
    got = {r.record_seq: r.other_keys for r in wiki.fold_alt_titles(spark, folder).collect()}
    assert got == {seq: sum(1 for k in raw[seq] if k not in ALT_TITLE_KEYS) for seq, _, _, _ in films}

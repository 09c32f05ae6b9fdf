"""Vocabulary normalisation and region resolution against brute-force Python."""

import difflib

import pyarrow.parquet as pq
import pytest
from paylens.plans import vocab


def _brute_region(rows, profiles, aliases, regions):
    lang = dict(zip(profiles["submission_id"], profiles["lang"]))
    en = {}
    ru = {}
    for lg, alias, region in zip(aliases["lang"], aliases["alias"], aliases["region"]):
        target = en if lg == "en" else ru
        key = alias.lower().strip()
        target[key] = min(target.get(key, region), region)
    canon = {r.lower(): r for r in sorted(regions)}
    out = {}
    for rid, sid, region, city in rows:
        src = region if region is not None and region.strip() not in ("", "-") else city
        if src is None:
            out[rid] = (None, None, False)
            continue
        src = src.strip().lower()
        t = src
        if lang.get(sid) == "en" and t in en:
            t = en[t].lower()
        if t in ru:
            t = ru[t].lower()
        if t in canon:
            res = canon[t]
        else:
            hits = difflib.get_close_matches(t, list(canon), n=1, cutoff=0.75) if t else []
            res = canon[hits[0]] if hits else None
        out[rid] = (src, res, res is not None)
    return out


def test_region_resolution_matches_brute_force(spark, folder):
    got = {r.row_id: (r.source_text, r.resolved, r.ok) for r in vocab.region_resolution(spark, folder).collect()}
    t = pq.read_table(f"{folder}/survey_rows.parquet", columns=["row_id", "submission_id", "region", "city"]).to_pydict()
    rows = list(zip(t["row_id"], t["submission_id"], t["region"], t["city"]))
    prof = pq.read_table(f"{folder}/survey_profiles.parquet", columns=["submission_id", "lang"]).to_pydict()
    al = pq.read_table(f"{folder}/place_aliases.parquet").to_pydict()
    regions = pq.read_table(f"{folder}/region_list.parquet").to_pydict()["region"]
    want = _brute_region(rows, prof, al, regions)
    assert len(got) == len(want)
    bad = [(k, got[k], want[k]) for k in want if (got[k][1], got[k][2]) != (want[k][1], want[k][2])]
    assert not bad, bad[:5]


_BLANK = ("", "nan", "none", "null", "n/a", "na", "-", "--")


def _expected(raw, label_of, keep_unmatched: bool, raises: bool):
    if raw is None or raw.strip().lower() in _BLANK:
        return None, True
    label = label_of(raw)
    if label is not None:
        return label, True
    return (raw.strip().lower() if keep_unmatched else None), not raises

"""Raw postings rendered as result pages and detail JSON come back unchanged through ingest.

The pages and bodies are made up here from the posting rows; the rendering
pads and escapes text the way real pages do.
"""

import html
import json
import os

from pyspark.sql import functions as F

from jobscope.operators.ingest import assemble_postings
from jobscope.schemas import DETAIL_FETCHES, PAGE_FETCHES, POSTING_COLUMNS
from jobscope.sources.tables import read_table
from tests.conftest import data_root


def _card(r):
    pay = (f'<div class="job-list-tag b-content"><span class="b-tag--default">{html.escape(r.salary_text)}</span>'
           '<span>員工50人</span></div>' if r.salary_text is not None else "")
    return (
        '<article class="b-block--top-bord job-list-item b-clearfix">'
        f'<h2 class="b-tit"><span class="b-tit__date">\n {html.escape(r.announce_date)} \n</span>'
        f'<a class="js-job-link" href="{html.escape(r.detail_url[len("https:"):])}">{html.escape(r.title)}</a></h2>'
        '<ul class="b-list-inline b-clearfix"><li class="b-txt--label">公司</li>'
        f'<li><a href="{html.escape(r.company_url[len("https:"):])}">\n {html.escape(r.company_name)} \n</a></li>'
        f'<li>{html.escape(r.industry)}</li></ul>'
        '<ul class="b-list-inline b-clearfix job-list-intro b-content">'
        f'<li>{html.escape(r.location)}</li><li>{html.escape(r.experience)}</li><li>{html.escape(r.education)}</li></ul>'
        f'<p class="job-list-item__info">{html.escape(r.description or "")}<p>unclosed</p>'
        f'{pay}</article>')


def _page(cards):
    return ('<!DOCTYPE html><html><head><script>var t = "</p>";</script></head><body>'
            '<div class="b-pager"><p>篩選條件<div id="js-job-content">' + "".join(cards)
            + '</div><footer><p>end</footer></body></html>')


def _detail(r):
    split = lambda s: [] if s == "" else s.split(",")
    return json.dumps({"data": {"jobDetail": {"jobDescription": r.description,
                                              "jobCategory": [{"code": "1", "description": c} for c in split(r.categories)]},
                                "condition": {"major": split(r.majors),
                                              "specialty": [{"description": s} for s in split(r.skills)],
                                              "other": r.other_conditions}}}, ensure_ascii=False)


def test_rendered_postings_round_trip(spark):
    raw = read_table(spark, os.path.join(data_root(), "sf0.01"), "postings_raw").dropDuplicates(
        ["keyword", "search_time", "page", "pos"])
    job_id = F.regexp_extract("detail_url", r"job/(.*)\?", 1)
    # Cards whose listing cannot be rendered faithfully are left out: no location
    # (the intro list would shift) or a job id shared by two cards of one crawl.
    shared = raw.groupBy("keyword", "search_time", job_id.alias("j")).count().filter("count > 1")
    rows = (raw.filter(F.col("location").isNotNull() & (job_id != ""))
               .join(shared, (raw.keyword == shared.keyword) & (raw.search_time == shared.search_time)
                     & (job_id == shared.j), "left_anti"))
    records = sorted(rows.collect(), key=lambda r: (r.keyword, r.search_time, r.page, r.pos))
    pages, details = {}, []
    for r in records:
        pages.setdefault((r.keyword, r.search_time, r.page), []).append(r)
        jid = r.detail_url.split("job/", 1)[1].rsplit("?", 1)[0]
        details.append((r.keyword, r.search_time, jid, "u", 1, True, 200, r.search_time, _detail(r)))
    page_rows = []
    for (keyword, t, page), cards in pages.items():
        cards = sorted(cards, key=lambda c: c.pos)
        page_rows.append((keyword, t, page, "u", 1, True, 200, t, _page(_card(c) for c in cards)))
    # Only contiguous card positions starting at 0 can be reproduced by rendering.
    contiguous = {key for key, cards in pages.items()
                  if sorted(c.pos for c in cards) == list(range(len(cards)))}
    # A crawl keeps its pages up to the first page that cannot be reproduced.
    expected_rows = []
    for r in records:
        pages_of_crawl = sorted(p for (k, t, p) in pages if (k, t) == (r.keyword, r.search_time))
        cut = next((i + 1 for i, p in enumerate(pages_of_crawl)
                    if p != i + 1 or (r.keyword, r.search_time, p) not in contiguous), None)
        if cut is None or r.page < cut:
            expected_rows.append(r)
    assert len(expected_rows) > 100
    out = assemble_postings(spark.createDataFrame(page_rows, PAGE_FETCHES),
                            spark.createDataFrame(details, DETAIL_FETCHES))
    got = {(r.keyword, r.search_time, r.page, r.pos): tuple(r[c] for c in POSTING_COLUMNS) for r in out.collect()}
    for r in expected_rows:
        key = (r.keyword, r.search_time, r.page, r.pos)
        assert got[key] == tuple(r[c] for c in POSTING_COLUMNS), key

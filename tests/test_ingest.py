"""Ingest stages on hand-built pages and detail bodies (all content made up for the tests)."""

import datetime as dt


from jobscope.operators import ingest
from jobscope.schemas import DETAIL_FETCHES, PAGE_FETCHES
from jobscope.sources.html_cards import page_cards

T0 = dt.datetime(2024, 1, 1, 9, 0, 0)
T1 = dt.datetime(2024, 1, 1, 9, 5, 0)

CARD = """
<article class="b-block--top-bord extra">
  <h2><span class="b-tit__date"> 3/01 </span>
      <a class="js-job-link" href="//jobs.example.com/job/j1?src=list"><em>資料</em>工程師</a></h2>
  <ul><li>公司</li><li><a href="//jobs.example.com/company/7"> R&amp;D 公司 </a></li><li>軟體業</li></ul>
  <ul class="b-list-inline b-clearfix job-list-intro b-content">
    <li>台北市信義區</li><li>2年以上</li><li>大學</li>
  </ul>
  <div class="job-list-tag b-content"><span>月薪35,000~50,001元</span><span>上市</span></div>
</article>
"""

NO_PAY_CARD = """
<article class="b-block--top-bord"><h2><span class="b-tit__date">
</span><a class="js-job-link" href="//jobs.example.com/job/j2?src=promo">廣告職缺</a></h2>
<ul><li>公司</li><li><a href="//jobs.example.com/company/8">乙公司</a></li><li>零售業</li></ul>
<ul class="b-list-inline b-clearfix job-list-intro b-content"><li>新北市板橋區</li><li>經歷不拘</li><li>高中</li></ul>
<p>unclosed paragraph
</article>
"""

PAGE = ("<!DOCTYPE html><html><head><script>var t = \"<p>x</p>\"; if (a < b) { c = \"</p>\"; }</script></head>"
        "<body><div><p>篩選條件<div id=\"js-job-content\">" + CARD + NO_PAY_CARD + "</div><footer><p>end</footer></body></html>")
END_PAGE = "<html><body><div class=\"b-tit\">搜尋條件無符合工作機會</div></body></html>"
EMPTY_PAGE = "<html><body><h1>503 Service Unavailable</h1></body></html>"


def test_card_fields_from_page():
    cards = page_cards(PAGE)
    assert len(cards) == 2
    first = cards[0]
    assert first["announce_date"] == "3/01"
    assert first["title"] == "資料工程師"
    assert first["company_name"] == "R&D 公司"
    assert first["company_url"] == "https://jobs.example.com/company/7"
    assert first["industry"] == "軟體業"
    assert first["salary_text"] == "月薪35,000~50,001元"
    assert (first["location"], first["experience"], first["education"]) == ("台北市信義區", "2年以上", "大學")
    assert first["detail_url"] == "https://jobs.example.com/job/j1?src=list"
    assert first["parse_error"] is None
    ad = cards[1]
    assert ad["announce_date"] == "" and ad["salary_text"] is None
    assert "salary_text" in ad["parse_error"]


def test_page_without_cards():
    assert page_cards(EMPTY_PAGE) == [] and page_cards(END_PAGE) == []


def _pages(spark, rows):
    full = [("python", T0, page, f"u{page}", attempt, ok, 200 if ok else None, T1, body)
            for page, attempt, ok, body in rows]
    return spark.createDataFrame(full, PAGE_FETCHES)


def _kept(spark, rows):
    picked = ingest.pick_page_responses(_pages(spark, rows))
    return sorted(r.page for r in ingest.truncate_pages(picked).collect())


def test_pages_cut_at_end_marker(spark):
    assert _kept(spark, [(1, 1, True, PAGE), (2, 1, True, PAGE), (3, 1, True, END_PAGE),
                         (4, 1, True, PAGE)]) == [1, 2]


def test_pages_cut_at_failed_page_and_gap(spark):
    assert _kept(spark, [(1, 1, True, PAGE), (2, 1, False, None), (3, 1, True, PAGE)]) == [1]
    assert _kept(spark, [(1, 1, True, PAGE), (3, 1, True, PAGE)]) == [1]
    assert _kept(spark, [(2, 1, True, PAGE)]) == []


def test_sixth_attempt_never_counts_and_error_page_is_kept(spark):
    rows = [(1, 1, True, EMPTY_PAGE)] + [(2, a, a == 6, PAGE if a == 6 else None) for a in range(1, 7)]
    assert _kept(spark, rows) == [1]


def test_pick_prefers_smallest_attempt_then_earliest_fetch(spark):
    rows = [("python", T0, 1, "u", 2, True, 200, T0, "late-attempt"),
            ("python", T0, 1, "u", 1, True, 200, T1, "b"),
            ("python", T0, 1, "u", 1, True, 200, T0, "c"),
            ("python", T0, 1, "u", 1, True, 200, T0, "a")]
    picked = ingest.pick_page_responses(spark.createDataFrame(rows, PAGE_FETCHES)).collect()
    assert [(r.attempt, r.body) for r in picked] == [(1, "a")]


DETAIL_OK = ('{"data":{"jobDetail":{"jobDescription":"建置資料管線","jobCategory":[{"description":"A"},'
             '{"description":"B"}]},"condition":{"major":[],"specialty":[{"description":"SQL"}],"other":"x0"}}}')


def _details(spark, bodies):
    rows = [("python", T0, f"j{i}", f"u{i}", 1, True, 200, T1, body) for i, body in enumerate(bodies)]
    parsed = ingest.parse_details(ingest.pick_detail_responses(spark.createDataFrame(rows, DETAIL_FETCHES)))
    return {r.job_id: r for r in parsed.collect()}


def test_parse_detail_fields(spark):
    row = _details(spark, [DETAIL_OK])["j0"]
    assert (row.description, row.categories, row.majors, row.skills, row.other_conditions) == \
        ("建置資料管線", "A,B", "", "SQL", "x0")
    assert row.withdrawn is False and row.parse_error is None


def test_unusual_details_are_named_or_read(spark):
    unlabelled = DETAIL_OK.replace('[{"description":"A"},', '[{"code":"A"},')
    no_label_text = DETAIL_OK.replace('[{"description":"A"},', '[{"description":null},')
    repeated_key = '{"data":1,' + DETAIL_OK[1:]
    rows = _details(spark, [unlabelled, no_label_text, repeated_key])
    assert rows["j0"].parse_error == "missing categories" and rows["j1"].parse_error is None
    assert rows["j2"].parse_error is None and rows["j2"].description == "建置資料管線"


def test_error_truthiness(spark):
    payload = DETAIL_OK[1:]
    bodies = ['{"error":{"code":1}}', '{"error":"職缺已關閉","data":[]}', '{"error":"0",' + payload,
              '{"error":"false",' + payload, '{"error":null,' + payload, '{"error":false,' + payload,
              '{"error":"",' + payload, '{"error":0,' + payload, '{"error":{},' + payload,
              '{"error":[],' + payload, '<html>429 Too Many Requests</html>']
    rows = _details(spark, bodies)
    withdrawn = [rows[f"j{i}"].withdrawn for i in range(len(bodies))]
    assert withdrawn == [True, True, True, True, False, False, False, False, False, False, False]
    assert rows["j0"].categories == "" and rows["j0"].parse_error is None
    assert rows["j4"].categories == "A,B"
    assert rows["j10"].parse_error is not None and rows["j10"].description == ""


def test_missing_path_and_null_values(spark):
    rows = _details(spark, ['{"data":{"jobDetail":{"jobDescription":null,"jobCategory":[]},'
                            '"condition":{"major":["數學"],"specialty":[],"other":null}}}',
                            '{"data":{"jobDetail":{"jobCategory":[]}}}'])
    nulls, missing = rows["j0"], rows["j1"]
    assert nulls.description is None and nulls.other_conditions is None and nulls.majors == "數學"
    assert nulls.parse_error is None
    assert missing.description == "" and missing.parse_error is not None


def test_attach_details_keeps_every_card(spark):
    pages = _pages(spark, [(1, 1, True, PAGE)])
    cards = ingest.extract_cards(ingest.truncate_pages(ingest.pick_page_responses(pages)))
    rows = [("python", T0, "j1", "u", 1, True, 200, T1, DETAIL_OK)]
    details = ingest.parse_details(ingest.pick_detail_responses(spark.createDataFrame(rows, DETAIL_FETCHES)))
    out = {r.pos: r for r in ingest.attach_details(cards, details).collect()}
    assert out[0].categories == "A,B" and out[0].parse_error is None
    assert out[1].categories == "" and out[1].parse_error is not None


def test_search_requests_encode_keyword(spark):
    rows = [("a b_1.txt", "a b", T0, 2, T0), ("_2.txt", "", T0, 3, T0), ("x_3.txt", "x", T0, None, T0),
            ("  _4.txt", "  ", T0, 1, T0)]
    from jobscope.schemas import SEARCHES
    out = ingest.search_requests(spark.createDataFrame(rows, SEARCHES)).orderBy("run_id", "page").collect()
    assert [(r.keyword, r.page) for r in out] == [("  ", 1), ("a b", 1), ("a b", 2)]
    assert "q=a%20b&" in out[1].url and out[1].url.endswith("page=1")


def test_stamp_snapshot_prefixes_the_key(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "page int, title string")
    out = ingest.stamp_snapshot(df, " 資料 分析", dt.datetime(2024, 3, 10, 2, 30, 0))
    assert out.columns == ["keyword", "search_time", "page", "title"]
    assert {(r.keyword, r.search_time) for r in out.collect()} == {(" 資料 分析", dt.datetime(2024, 3, 10, 2, 30))}

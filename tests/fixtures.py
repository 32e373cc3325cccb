"""Small hand-built inputs shared by the tests. All values are made up for the tests."""

import datetime as dt

from jobscope.schemas import POSTINGS_RAW

T0 = dt.datetime(2024, 3, 5, 9, 0, 0)

# One snapshot, page 1: (pos, announce_date, title, salary_text, location, categories, other_conditions)
GOLDEN_CARDS = [
    (0, "", "資料工程師", "月薪99,000元", "台北市信義區", "A", "x0"),
    (1, "3/01", "資料工程師", "月薪35,000~50,001元", "台北市信義區", "A,B", "x0"),
    (2, "3/01", "資料分析師", "月薪70,000元", "台中市西屯區", "A", "x0"),
    (3, "3/01", "資料實習生", "月薪26,000元", "台北市中正區", "A", "x1"),
    (4, "3/01", "資料工程師", "月薪60,000元", "台北市中正區", "A", "x1"),
    (5, "3/02", "資料助理", "時薪180元", "新北市板橋區", "A", "x2"),
    (6, "3/02", "資料工程師", "月薪80,000元", "日本東京", "A", "x3"),
    (7, "3/02", "資料工程師", "月薪80,000元", "臺北市中山區", "A", "x4"),
    (8, "3/02", "資料工程師", "年薪900,000元以上", "新竹市", "A", "x5"),
    (9, "3/03", "資料工程師", "待遇面議", "新竹縣竹北市", "", ""),
    (10, "3/03", "資料工程師", "月薪45,000元", "高雄市前鎮區", "A", ""),
    (11, "3/03", "工讀人員", "月薪30,000元", "新竹市", "A", "x6"),
    (12, "3/04", "資料工程師", "月薪50,000元以上", "台北市大安區", "A,B", "x7"),
    (13, "3/04", "資料工程師", "月薪40,000~60,000元", "新北市板橋區", "A", "x8"),
    (14, "3/04", "資料工程師", "月薪40,004元", "台北市內湖區", "A,C", "x9"),
]


def posting_row(keyword, search_time, page, pos, announce_date="3/01", title="資料工程師",
                company="甲公司", industry="軟體業", categories="A", salary_text="月薪40,000元",
                location="台北市信義區", experience="經歷不拘", education="大學", majors="",
                skills="", other_conditions="x", job_id=None):
    job = job_id or f"j{page}-{pos}"
    return (keyword, search_time, page, pos, announce_date, title, company,
            f"https://jobs.example.com/company/{company}", industry, "desc", categories, salary_text,
            location, experience, education, majors, skills, other_conditions,
            f"https://jobs.example.com/job/{job}?src=list")


def golden_rows(keyword="資料分析", search_time=T0):
    return [posting_row(keyword, search_time, 1, pos, announce_date=date, title=title, salary_text=pay,
                        location=loc, categories=cats, other_conditions=oc)
            for pos, date, title, pay, loc, cats, oc in GOLDEN_CARDS]


def golden_df(spark, keyword="資料分析", search_time=T0):
    return spark.createDataFrame(golden_rows(keyword, search_time), POSTINGS_RAW)

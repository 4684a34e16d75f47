"""Table-level jobs: each takes a session and the folder holding the input tables.

These are the entry points a scheduler calls. Each reads only the tables it needs, runs one
operator chain and returns a lazy DataFrame; nothing is collected to the driver. Parameters that
select a window or a ranking period have defaults for a quick look and can be passed explicitly.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from feedlake.functions.id_filter import id_filter, maybe_wanted
from feedlake.functions.picks import keep_first_good
from feedlake.functions.text import (normalize_counts, normalize_counts_legacy, squeeze,
                                     squeeze_industry, squeeze_keep_spaces, squeeze_link,
                                     unescape_text)
from feedlake.operators import activity as AC
from feedlake.operators import audience as AU
from feedlake.operators import comments as CM
from feedlake.operators import conform as CF
from feedlake.operators import coverage as CV
from feedlake.operators import dataset as DS
from feedlake.operators import edges as ED
from feedlake.operators import history as HI
from feedlake.operators import legacy as LG
from feedlake.operators import paging as PG
from feedlake.operators import posts as PS
from feedlake.operators import profiles as PF
from feedlake.operators import rankings as RK
from feedlake.operators import stored as ST
from feedlake.operators import threads as TH
from feedlake.plans import ingest as IN
from feedlake.plans.crawl_plan import crawl_plan as plan_crawl
from feedlake.plans.parsed import LandedPages, Parsed
from feedlake.session import fresh_path
from feedlake.sources import captures as CP
from feedlake.sources import store as SS
from feedlake.sources.tables import Tables
from feedlake.streaming import bursts as BU
from feedlake.streaming import health as HE
from feedlake.streaming.incremental import incremental_ingest as incremental_ingest_stream

# Defaults for parameterised jobs: a one-week crawl window, the ranking board of that week, an
# edge cap of 2000 per account and direction, and a sample size for row previews.
DEFAULT_START = "2024-03-25"
DEFAULT_END = "2024-03-31"
DEFAULT_BOARD_DATE = "2024-03-04"
DEFAULT_PERIOD = "week"
DEFAULT_EDGE_CAP = 2000
DEFAULT_TAKE = 10
DEFAULT_TOP = 100
DEFAULT_GAP_SECONDS = 3600


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# --- captures -------------------------------------------------------------------------------

def capture_scan(spark, folder):
    return CP.capture_scan(_t(spark, folder).captures)


def captures_by_kind(spark, folder, path=None):
    """Store the captures with one folder for each kind of page, and count them per kind."""
    stored = CP.store_by_kind(_t(spark, folder).captures, path or fresh_path(spark, "captures-by-kind"))
    return stored.groupBy(F.col(CP.STORED_KIND).alias("kind")).agg(F.count("*").alias("captures"))


def first_good_capture(spark, folder):
    return CP.first_good_capture(_t(spark, folder).captures)


def classify_responses(spark, folder):
    return CM.classify_responses(_t(spark, folder).captures)


# --- rankings -------------------------------------------------------------------------------

def ranking_categories(spark, folder):
    return RK.ranking_categories(_t(spark, folder).captures)


def ranking_head_entries(spark, folder):
    return RK.ranking_head_entries(_t(spark, folder).captures)


def drop_newcomers(spark, folder):
    return RK.drop_newcomers(RK.ranking_head_entries(_t(spark, folder).captures))


def ranking_tail_entries(spark, folder):
    return RK.ranking_tail_entries(_t(spark, folder).captures)


def ranking_union(spark, folder):
    cap = _t(spark, folder).captures
    return RK.ranking_union(RK.drop_newcomers(RK.ranking_head_entries(cap)), RK.ranking_tail_entries(cap))


def new_ranking_entries(spark, folder):
    t = _t(spark, folder)
    return RK.new_ranking_entries(ranking_union(spark, folder), t.board_history)


def board_completeness(spark, folder):
    t = _t(spark, folder)
    return RK.board_completeness(RK.ranking_categories(t.captures), t.board_history)


def distinct_ranked_accounts(spark, folder, date=DEFAULT_BOARD_DATE, period_type=DEFAULT_PERIOD):
    return RK.distinct_ranked_accounts(_t(spark, folder).board_history, date, period_type)


def period_keys(spark, folder):
    return RK.period_keys(_t(spark, folder).board_history)


def table_scan(spark, folder, date=DEFAULT_BOARD_DATE, period_type=DEFAULT_PERIOD):
    return ST.table_scan(_t(spark, folder).board_history, date, period_type)


def take_rows(spark, folder, n=DEFAULT_TAKE):
    return ST.take_rows(_t(spark, folder).board_history, n)


def seed_scan(spark, folder):
    return ST.seed_scan(_t(spark, folder).seed_accounts)


# --- column cleaning ------------------------------------------------------------------------

def strip_markup(spark, folder):
    return PS.strip_markup_texts(_t(spark, folder).captures)


# Count columns whose distinct texts the two count-conversion jobs report.
POST_COUNT_TEXTS = ["forward_count", "comment_count", "like_count"]
PROFILE_COUNT_TEXTS = ["growth_value", "vip_rank", "_c20", "_c21", "_c22"]


def normalize_counts_job(spark, folder):
    t = _t(spark, folder)
    raw = LG.count_texts(t.post_dump, POST_COUNT_TEXTS, keep_null=False)
    return raw.withColumn("value", normalize_counts("raw"))


def normalize_counts_legacy_job(spark, folder):
    t = _t(spark, folder)
    raw = LG.count_texts(t.profile_dump, PROFILE_COUNT_TEXTS, keep_null=True)
    return raw.withColumn("value", normalize_counts_legacy("raw"))


def normalize_api_times(spark, folder):
    return CM.normalize_api_times(_t(spark, folder).captures)


def unescape_text_job(spark, folder):
    cards = PS.feed_cards(_t(spark, folder).captures)
    raw = cards.select(F.explode(F.regexp_extract_all("card", F.lit(r'(?s)nick-name=\\"(.*?)\\"'), 1))
                       .alias("raw")).distinct()
    return raw.withColumn("text", unescape_text("raw"))


def squeeze_text(spark, folder):
    caps = _t(spark, folder).captures
    pages = CP.request_keys(CP.good(CP.of_kind(caps, "info")))
    rows = pages.select("url", "request_body", "attempt", "fetched_at", "capture_id",
                        F.posexplode_outer(F.regexp_extract_all(
                            "body", F.lit(r'(?d)<span class=\\"pt_detail\\">(.*?)<\\/span>'), 1))
                        .alias("position", "raw"))
    raw = keep_first_good(rows, "position").where(F.col("raw").isNotNull()).select("raw").distinct()
    return raw.select("raw", squeeze("raw").alias("plain"), squeeze_keep_spaces("raw").alias("keep_spaces"),
                      squeeze_industry("raw").alias("industry"), squeeze_link("raw").alias("link"))


def repair_ids(spark, folder):
    return LG.repair_ids(_t(spark, folder).comment_dump)


def stamp_snapshot_date(spark, folder):
    t = _t(spark, folder)
    return LG.stamp_snapshot_date(t.profile_dump, t.edge_dump, t.post_dump, t.comment_dump)


def valid_timestamps(spark, folder):
    return LG.valid_timestamps(_t(spark, folder).comment_dump)


# --- legacy dumps ---------------------------------------------------------------------------

def drop_invalid_uids(spark, folder):
    return LG.drop_invalid_uids(_t(spark, folder).profile_dump)


def clean_profile_dump(spark, folder):
    return LG.clean_profile_dump(_t(spark, folder).profile_dump)


def clean_edge_dump(spark, folder):
    return LG.clean_edge_dump(_t(spark, folder).edge_dump)


def clean_post_dump(spark, folder):
    return LG.clean_post_dump(_t(spark, folder).post_dump)


def clean_comment_dump(spark, folder):
    return LG.clean_comment_dump(_t(spark, folder).comment_dump)


# --- stored-table selections ----------------------------------------------------------------

def posts_in_window(spark, folder, start=DEFAULT_START, end=DEFAULT_END):
    t = _t(spark, folder)
    return ST.posts_in_window(t.post_dump, ST.seed_uids(t.seed_accounts), start, end)


def ranked_window_comments(spark, folder, date=DEFAULT_BOARD_DATE, period_type=DEFAULT_PERIOD,
                           start=DEFAULT_START, end=DEFAULT_END):
    t = _t(spark, folder)
    return ST.ranked_window_comments(t.board_history, t.post_dump, t.comment_dump, date,
                                     period_type, start, end)


def thread_expansion(spark, folder, start=DEFAULT_START, end=DEFAULT_END):
    t = _t(spark, folder)
    return ST.thread_expansion(t.seed_accounts, t.post_dump, t.comment_dump, t.reply_store, start, end)


def new_profiles(spark, folder):
    t = _t(spark, folder)
    return ST.new_profiles(t.seed_accounts, t.profile_dump)


def pending_accounts(spark, folder, stage="weibo", start=DEFAULT_START, end=DEFAULT_END):
    t = _t(spark, folder)
    return ST.pending_accounts(t.seed_accounts, t.ledger, stage, start, end)


def stage_progress(spark, folder, start=DEFAULT_START, end=DEFAULT_END):
    t = _t(spark, folder)
    return ST.stage_progress(t.seed_accounts, t.ledger, start, end)


# --- comments -------------------------------------------------------------------------------

def root_comments(spark, folder):
    return CM.root_comments(_t(spark, folder).captures)


def reply_comments(spark, folder):
    return CM.reply_comments(_t(spark, folder).captures)


def comment_authors(spark, folder):
    return CM.comment_authors(_t(spark, folder).captures)


def new_comments(spark, folder):
    t = _t(spark, folder)
    root = CM.comment_keys(t.captures, "root").withColumnRenamed("parent", "mid")
    replies = CM.comment_keys(t.captures, "reply").withColumnRenamed("parent", "first_comment_id")
    return CM.new_comments(root, replies, t.comment_dump, t.reply_store)


def stored_comment_pages(spark, folder):
    t = _t(spark, folder)
    return CM.stored_comment_pages(t.captures, t.comment_dump, t.reply_store)


def approx_post_commenters(spark, folder):
    picked = CM.comments_with_authors(_t(spark, folder).captures, "root", columns=["uid"])
    return CM.approx_post_commenters(picked)


def comment_cursor_chain(spark, folder):
    return PG.comment_cursor_chain(_t(spark, folder).captures)


def comments_of_window_posts(spark, folder, start=DEFAULT_START, end=DEFAULT_END):
    t = _t(spark, folder)
    posts = ST.posts_in_window(t.post_dump, ST.seed_uids(t.seed_accounts), start, end).select("mid").distinct()
    # Only pages of these posts are parsed: their urls name the post.
    pages = maybe_wanted(CP.of_kind(t.captures, "comments"), CP.url_param("mid"), id_filter(posts, "mid"))
    root = CM.comment_keys(pages, "root").withColumnRenamed("parent", "mid")
    return root.join(posts, "mid", "left_semi")


# --- posts ----------------------------------------------------------------------------------

def feed_cards(spark, folder):
    return PS.feed_cards(_t(spark, folder).captures)


def _cards(spark, folder):
    return PS.feed_card_rows(_t(spark, folder).captures).where(F.col("card").isNotNull())


def post_headers(spark, folder):
    return PS.post_headers(_cards(spark, folder))


def post_pictures(spark, folder):
    return PS.post_pictures(_cards(spark, folder))


def post_engagement(spark, folder):
    return PS.post_engagement(_cards(spark, folder))


def drop_pinned_cards(spark, folder):
    return PS.drop_pinned_cards(_cards(spark, folder)).select("capture_id", "position", "mid")


def post_bodies(spark, folder):
    return PS.post_bodies(PS.post_texts(_t(spark, folder).captures))


def post_topics(spark, folder):
    return PS.post_topics(PS.post_texts(_t(spark, folder).captures))


def post_links(spark, folder):
    return PS.post_links(PS.post_texts(_t(spark, folder).captures))


def assemble_posts(spark, folder):
    return PS.assemble_posts(_t(spark, folder).captures)


def feed_cutoff(spark, folder):
    t = _t(spark, folder)
    return PS.feed_cutoff(t.captures, t.post_dump)


def new_posts(spark, folder, start=DEFAULT_START, end=DEFAULT_END):
    t = _t(spark, folder)
    return PS.new_posts(t.captures, t.post_dump, start, end)


# --- profiles -------------------------------------------------------------------------------

def page_config(spark, folder):
    return PF.page_config(PF.home_pages(_t(spark, folder).captures, counters=False))


def account_grade(spark, folder):
    return PF.account_grade(PF.home_pages(_t(spark, folder).captures, counters=False))


def org_profiles(spark, folder):
    cap = _t(spark, folder).captures
    return PF.org_profiles(PF.home_pages(cap, counters=False), PF.about_pages(cap, PF.ABOUT_FIELDS))


def person_profiles(spark, folder):
    names = [c for c in PF.PERSON_COLUMNS if c not in ("uid", "page_id")]
    return PF.person_profiles(PF.info_pages(_t(spark, folder).captures, names))


def profile_affiliations(spark, folder):
    return PF.profile_affiliations(PF.info_pages(_t(spark, folder).captures, ["company", "university", "tags"]))


def profile_counters(spark, folder):
    cap = _t(spark, folder).captures
    return PF.profile_counters(PF.home_pages(cap), PF.about_pages(cap, ["about_vip_rank", "about_growth_value"]),
                               PF.info_pages(cap, [f"info_{c}" for c in PF.COUNTERS]))


def assemble_profiles(spark, folder):
    cap = _t(spark, folder).captures
    return PF.assemble_profiles(PF.home_pages(cap), PF.about_pages(cap), PF.info_pages(cap))


# --- edges ----------------------------------------------------------------------------------

def follow_edges(spark, folder):
    return ED.follow_edges(_t(spark, folder).captures).drop("capture_id")


def follow_edges_html(spark, folder):
    return ED.follow_edges_html(_t(spark, folder).captures)


def edge_quota(spark, folder, cap=DEFAULT_EDGE_CAP):
    t = _t(spark, folder)
    return ED.edge_quota(t.captures, t.edge_dump, cap)


def edge_page_cap(spark, folder, cap=DEFAULT_EDGE_CAP):
    return PG.edge_page_cap(_t(spark, folder).captures, cap)


def missing_edge_pages(spark, folder, cap=DEFAULT_EDGE_CAP):
    return PG.missing_edge_pages(edge_quota(spark, folder, cap))


def snapshot_union(spark, folder):
    t = _t(spark, folder)
    return ED.snapshot_union(LG.clean_edge_dump(t.edge_dump), ED.follow_edges(t.captures))


# --- coverage -------------------------------------------------------------------------------

def completion_ledger(spark, folder, start=DEFAULT_START, end=DEFAULT_END):
    t = _t(spark, folder)
    return CV.completion_ledger(t.captures, t.seed_accounts, t.ledger, t.post_dump, start, end)


def failed_accounts(spark, folder, start=DEFAULT_START, end=DEFAULT_END):
    t = _t(spark, folder)
    parsed = Parsed(spark, LandedPages(t.captures), t.post_dump, start, end).prepare(
        "text_rows", "chains", "root_comments", "feed_parts", "feed_cutoff", "feed_status")
    return CV.failed_accounts(t.captures, t.seed_accounts, t.post_dump, start, end, parsed)


def schema_conform(spark, folder, path=None):
    """Check the post dump against the posts table; accepted and rejected rows are written apart."""
    checked = CF.conform(LG.clean_post_dump(_t(spark, folder).post_dump), CF.POSTS, keep=["spider_time"])
    return CF.write_apart(checked, path or fresh_path(spark, "checked-posts"))


# --- ingests (each run appends to a store; by default a new one under the shared folder) -----

def _inputs(spark, folder, accounts):
    """The input tables; ``accounts``, a DataFrame with ``uid``, takes the place of the seed list."""
    inputs = _t(spark, folder)
    return inputs if accounts is None else IN.AccountTables(inputs, accounts)


def _store(spark, store):
    return IN.Store(spark, store or fresh_path(spark, "feedlake-store"))


def ranking_ingest(spark, folder, date=DEFAULT_BOARD_DATE, period_type=DEFAULT_PERIOD, store=None):
    return IN.ranking_ingest(_t(spark, folder), _store(spark, store), date, period_type)


def profile_ingest(spark, folder, store=None, accounts=None):
    return IN.profile_ingest(_inputs(spark, folder, accounts), _store(spark, store))


def edge_ingest(spark, folder, cap=DEFAULT_EDGE_CAP, store=None):
    return IN.edge_ingest(_t(spark, folder), _store(spark, store), cap)


def post_ingest(spark, folder, start=DEFAULT_START, end=DEFAULT_END, store=None, accounts=None):
    return IN.post_ingest(_inputs(spark, folder, accounts), _store(spark, store), start, end)


def comment_ingest(spark, folder, start=DEFAULT_START, end=DEFAULT_END, store=None, accounts=None):
    return IN.comment_ingest(_inputs(spark, folder, accounts), _store(spark, store), start, end)


def reply_ingest(spark, folder, start=DEFAULT_START, end=DEFAULT_END, store=None, accounts=None):
    return IN.reply_ingest(_inputs(spark, folder, accounts), _store(spark, store), start, end)


def window_crawl_run(spark, folder, start=DEFAULT_START, end=DEFAULT_END, store=None, accounts=None):
    return IN.window_crawl_run(_inputs(spark, folder, accounts), _store(spark, store), start, end)


def crawl_plan(spark, folder, start=DEFAULT_START, end=DEFAULT_END, store=None, accounts=None):
    """The requests still missing for a window; give the ``store`` of earlier runs to plan what follows them."""
    return plan_crawl(_inputs(spark, folder, accounts), _store(spark, store), start, end)


def board_crawl_run(spark, folder, date=DEFAULT_BOARD_DATE, period_type=DEFAULT_PERIOD, cap=DEFAULT_EDGE_CAP,
                    start=DEFAULT_START, end=DEFAULT_END, store=None):
    return IN.board_crawl_run(_t(spark, folder), _store(spark, store), date, period_type, cap, start, end)


def legacy_backfill(spark, folder, store=None):
    return IN.legacy_backfill(_t(spark, folder), _store(spark, store))


def incremental_ingest(spark, folder, start=DEFAULT_START, end=DEFAULT_END, store=None,
                       checkpoint=None, max_files_per_trigger=None):
    store_path = store or fresh_path(spark, "feedlake-store")
    checkpoint = checkpoint or f"{store_path}/_stream_checkpoint"
    return incremental_ingest_stream(spark, folder, store_path, checkpoint, start, end,
                                     max_files_per_trigger)


def crawl_health(spark, folder, landed=None, checkpoint=None, max_files_per_trigger=None):
    landed = landed or fresh_path(spark, "request-outcomes")
    return HE.crawl_health(spark, folder, landed, checkpoint or f"{landed}-checkpoint", max_files_per_trigger)


# --- stored tables: versioned update and CSV export ------------------------------------------

# Example update: move one account's ranking rows to another board date.
DEFAULT_UPDATE_UID = 1900000001
DEFAULT_UPDATE_DATE = "2024-03-11"
EXPORT_COLUMNS = ["date", "period_type", "field_id", "field_name", "uid", "screen_name", "score",
                  "curr_rank"]


def table_update(spark, folder, uid=DEFAULT_UPDATE_UID, new_date=DEFAULT_UPDATE_DATE, table=None):
    """Set ``date`` on the ranking rows of one account, written as a new table version."""
    board = _t(spark, folder).board_history
    updated = SS.update_where(board, F.col("uid") == F.lit(uid), {"date": F.lit(new_date)})
    _, rows = SS.write_version(updated, table or fresh_path(spark, "rankings"))
    return rows


def csv_export(spark, folder, path=None):
    """Export the ranking table's chosen columns as tab-separated text and read it back."""
    path = path or fresh_path(spark, "rankings-export")
    SS.export_csv(_t(spark, folder).board_history, path, EXPORT_COLUMNS)
    return SS.read_export(spark, path, EXPORT_COLUMNS)


# --- reports over the stored tables -----------------------------------------------------------

def account_activity(spark, folder):
    t = _t(spark, folder)
    return AC.account_activity(t.post_dump, t.comment_dump)


def account_growth(spark, folder):
    return AC.account_growth(LG.clean_profile_dump(_t(spark, folder).profile_dump))


def topic_trends(spark, folder):
    return AC.topic_trends(_t(spark, folder).post_dump)


def edge_attributes(spark, folder):
    return ED.edge_attributes(_t(spark, folder).captures)


def comment_threads(spark, folder):
    t = _t(spark, folder)
    return TH.comment_threads(t.thread_posts, t.thread_comments)


def reply_influence(spark, folder):
    t = _t(spark, folder)
    return TH.reply_influence(t.thread_posts, t.thread_comments)


def edge_reciprocity(spark, folder):
    return AC.edge_reciprocity(_t(spark, folder).edge_dump)


def covered_days(spark, folder):
    return HI.covered_days(_t(spark, folder).ledger)


def profile_history(spark, folder):
    return HI.profile_history(LG.clean_profile_dump(_t(spark, folder).profile_dump))


def ranked_posts(spark, folder, period_type=DEFAULT_PERIOD):
    t = _t(spark, folder)
    return HI.ranked_posts(t.post_dump, t.board_history, period_type)


def top_commenters(spark, folder, k=DEFAULT_TOP):
    return AU.top_commenters(_t(spark, folder).thread_comments, k)


def audience_totals(spark, folder, start=DEFAULT_START, end=DEFAULT_END, summaries=None):
    """Answered from the daily summaries at ``summaries``, which are made first unless given."""
    t = _t(spark, folder)
    if summaries is None:
        summaries = fresh_path(spark, "daily-audience")
        AU.daily_audience(t.comment_dump, t.post_dump, t.seed_accounts, t.profile_dump).write.parquet(summaries)
    return AU.audience_totals(spark.read.parquet(summaries), start, end)


def discussion_circles(spark, folder):
    t = _t(spark, folder)
    return TH.discussion_circles(t.thread_posts, t.thread_comments)


def comment_bursts(spark, folder, gap_seconds=DEFAULT_GAP_SECONDS, landed=None, checkpoint=None, max_files_per_trigger=None):
    landed = landed or fresh_path(spark, "landed-comments")
    return BU.streamed_bursts(spark, folder, landed, checkpoint or f"{landed}-checkpoint", gap_seconds, max_files_per_trigger)


def current_dataset(spark, folder, path=None):
    t = _t(spark, folder)
    snapshots = {"profiles": LG.clean_profile_dump(t.profile_dump), "edges": LG.clean_edge_dump(t.edge_dump),
                 "posts": LG.clean_post_dump(t.post_dump), "comments": LG.clean_comment_dump(t.comment_dump),
                 "replies": t.reply_store}
    return DS.current_dataset(snapshots, path or fresh_path(spark, "current-dataset"))

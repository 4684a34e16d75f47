"""Batch ingests: landed captures -> new rows appended to stored tables, plus ledger and failures.

Every ingest follows the same shape:

1. build the candidate rows from the captures with the operators;
2. anti-join them against everything already stored (the earlier dumps and every run appended to
   the store), so a rerun with the same inputs appends nothing;
3. append the rows as a new run, then the ledger rows, then the failures (data before ledger);
4. return the appended rows, read back from storage (which also cuts the plan's lineage).

The store is a folder on shared storage (see :func:`feedlake.session.fresh_path`).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.picks import pick_one
from feedlake.functions.text import clean_id, normalize_counts_legacy, parse_minute_or_second, read_int_id, snapshot_date
from feedlake.operators import conform as CF
from feedlake.operators import coverage as CV
from feedlake.operators import edges as ED
from feedlake.operators import legacy as LG
from feedlake.operators import paging as PG
from feedlake.operators import posts as PS
from feedlake.operators import profiles as PF
from feedlake.operators import rankings as RK
from feedlake.operators import stored as ST
from feedlake.plans.parsed import LandedPages, Parsed, StoredFacts
from feedlake.session import cut_lineage
from feedlake.sources.store import append_run, new_run_id, read_stored, scan_dumps
from feedlake.sources.tables import Tables

LEDGER_SCHEMA = "start_date date, end_date date, info_type string, uid bigint"
FAILURE_SCHEMA = "stage string, uid bigint, reasons array<string>, start_date date, end_date date"
POST_SCHEMA = ("mid string, uid bigint, screen_name string, created_at timestamp_ntz, "
               "app_source string, pictures array<string>, content string, "
               "content_topics array<string>, urls array<string>, forward_count bigint, "
               "comment_count bigint, like_count bigint")
_AUTHOR_SCHEMA = ("uid bigint, screen_name string, home_url string, gender string, "
                  "weibo_count bigint, verified boolean, verified_type int, verified_type_ext int, "
                  "verified_reason string, description string, mbtype int, urank int, mbrank int, "
                  "followers_count bigint, fans_count bigint")
_COMMENT_BODY = ("created_at timestamp_ntz, floor_number int, content string, source string, "
                 "comment_badge string, reply_count bigint, like_count bigint, ")
COMMENT_SCHEMA = "mid string, comment_id string, " + _COMMENT_BODY + _AUTHOR_SCHEMA
REPLY_SCHEMA = "first_comment_id string, comment_id string, " + _COMMENT_BODY + _AUTHOR_SCHEMA
RANKING_SCHEMA = ("date string, period_type string, field_id int, field_name string, uid bigint, "
                  "screen_name string, score double, curr_rank int, last_rank int, rank_up_down string")
PROFILE_SCHEMA = ("uid bigint, screen_name string, authentication_grade string, "
                  "industry_category string, sex string, location string, sexual_orientation string, "
                  "marriage string, birthday string, blood_type string, blog string, "
                  "style_domain string, intro string, regist_time date, ip_region string, "
                  "authentication string, company string, university string, tags array<string>, "
                  "follower_num bigint, fans_num bigint, post_num bigint, growth_value bigint, "
                  "vip_rank int")
EDGE_SCHEMA = ("friendship string, uid bigint, id bigint, idstr string, name string, gender string, "
               "location string, province int, city int, description string, created_at string, "
               "followers_count bigint, followers_count_str string, friends_count int, "
               "statuses_count int, favourites_count int, bi_followers_count int, verified boolean, "
               "verified_type int, verified_reason string, mbrank int, status_total_cnt int")
MISSING_PAGE_SCHEMA = "uid bigint, friendship string, page int"
# Parsed intermediates each stage reads (see feedlake.plans.parsed.Parsed).
POST_NEEDS = ("text_rows", "feed_parts", "feed_cutoff", "feed_status")
COMMENT_NEEDS = ("root_comments", "root_chains")
REPLY_NEEDS = ("reply_comments", "reply_chains")
STORED_SCHEMAS = {"profiles": PROFILE_SCHEMA, "edges": EDGE_SCHEMA, "posts": POST_SCHEMA,
                  "comments": COMMENT_SCHEMA}


def spark_schema(spark: SparkSession, ddl: str):
    """The StructType of a DDL column list."""
    return spark.createDataFrame([], ddl).schema


@dataclass
class Store:
    """The shared folder holding appended tables, and the inputs they extend."""

    spark: SparkSession
    path: str
    #: Whether accounts that earlier runs finished are left out of later ones.
    skip_finished: bool = True
    #: Failures that the last run into each table found, whether stored before or not.
    failed: dict[str, DataFrame] = field(default_factory=dict)

    def read(self, table: str, schema: str) -> DataFrame:
        return read_stored(self.spark, self.path, table, schema)

    def ledger(self, inputs: Tables) -> DataFrame:
        """Ledger rows from the input ledger plus every ledger row appended to the store."""
        given = inputs.ledger.select("start_date", "end_date", "info_type", "uid")
        return given.unionByName(self.read("ledger", LEDGER_SCHEMA)) if self.skip_finished else given


def _append_outputs(store: Store, run_id: str, rows: DataFrame, table: str,
                    ledger: DataFrame | None = None, failures: DataFrame | None = None,
                    start: str | None = None, end: str | None = None) -> DataFrame:
    written = append_run(rows, store.path, table, run_id)
    if ledger is not None:
        names = ["start_date", "end_date", "info_type", "uid"]
        append_run(_unseen(ledger.select(*names), store.read("ledger", LEDGER_SCHEMA)), store.path, "ledger", run_id)
    if failures is not None:
        if start is not None:
            s, e = ST.check_window(start, end)
            failures = failures.withColumns({"start_date": F.lit(s), "end_date": F.lit(e)})
        else:
            failures = failures.withColumns({"start_date": F.lit(None).cast("date"),
                                             "end_date": F.lit(None).cast("date")})
        failures = cut_lineage(failures.select("stage", "uid", "reasons", "start_date", "end_date"), "failures")
        store.failed[table] = failures
        append_run(_unseen(failures, store.read("failures", FAILURE_SCHEMA)), store.path, "failures",
                   f"{run_id}-{table}")
    return written


def _unseen(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows that no stored row equals in every column, so that a rerun appends none again."""
    old = stored.select(*[F.col(c).alias(f"old_{c}") for c in rows.columns])
    same = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in rows.columns]
    return rows.join(old, same, "left_anti")


def _settle(accounts: DataFrame, finished: DataFrame, reasons: DataFrame, stage: str, other: str) -> DataFrame:
    """One failure record for each account that did not finish, and none for one that did.

    ``other`` is the reason of accounts that no more exact one is known for.
    """
    open_ = accounts.select("uid").distinct().join(finished.select("uid"), "uid", "left_anti")
    known = reasons.join(open_, "uid", "left_semi")
    rest = open_.join(known, "uid", "left_anti")
    return CV.collect_reasons(known.unionByName(
        rest.select(F.lit(stage).alias("stage"), "uid", F.lit(other).alias("reason"))))


# ---------------------------------------------------------------------------------------------
# Rankings, profiles, edges


def ranking_rows(inputs: Tables, store: Store, date: str, period_type: str) -> DataFrame:
    stored = inputs.board_history.select(*RK.RANK_COLUMNS).unionByName(store.read("rankings", RANKING_SCHEMA))
    return RK.ranking_rows_for_board(inputs.captures, stored, date, period_type)


def ranking_ingest(inputs: Tables, store: Store, date: str, period_type: str) -> DataFrame:
    """New ranking rows of one date and period type, appended to the rankings table."""
    rows = ranking_rows(inputs, store, date, period_type)
    return _append_outputs(store, new_run_id(), rows, "rankings")


def profile_rows(inputs: Tables, store: Store) -> tuple[DataFrame, DataFrame]:
    """Profiles of seed accounts without a stored profile, and (stage, uid, reasons) failures."""
    cap = inputs.captures
    stored = ST.stored_profile_uids(inputs.profile_dump).unionByName(
        store.read("profiles", PROFILE_SCHEMA).select("uid"))
    todo = ST.seed_uids(inputs.seed_accounts).join(stored, "uid", "left_anti")
    homes, abouts, infos = PF.home_pages(cap), PF.about_pages(cap), PF.info_pages(cap)
    built = (PF.assemble_profiles(homes, abouts, infos).join(todo, "uid", "left_semi")
             .where(F.col("screen_name").isNotNull()))
    reasons = CV.profile_reasons(cap, todo)
    unbuilt = todo.join(built, "uid", "left_anti").join(reasons, "uid", "left_anti")
    reasons = reasons.unionByName(unbuilt.select(F.lit("profile").alias("stage"), "uid",
                                                 F.lit("no_screen_name").alias("reason")))
    return built, CV.collect_reasons(reasons)


def profile_ingest(inputs: Tables, store: Store) -> DataFrame:
    rows, failures = profile_rows(inputs, store)
    return _append_outputs(store, new_run_id(), rows, "profiles", failures=failures)


def edge_rows(inputs: Tables, store: Store, cap: int,
              accounts: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New edges within the cap, missing pages, and accounts whose first page is unusable.

    ``accounts`` limits all three to the accounts it lists.
    """
    captures = inputs.captures
    kept = PG.edge_page_cap(captures, cap).select("capture_id")
    edges = ED.follow_edges(captures).join(kept, "capture_id", "left_semi")
    edges = pick_one(edges.where(F.col("id").isNotNull()), ["friendship", "uid", "id"],
                     ["page", "position"])
    stored = (ED.stored_edge_owners(inputs.edge_dump)
              .unionByName(store.read("edges", EDGE_SCHEMA).select("uid", "friendship", "id")))
    rows = edges.join(stored, ["uid", "friendship", "id"], "left_anti").select(*ED.EDGE_COLUMNS)
    missing = PG.missing_edge_pages(ED.edge_quota(captures, inputs.edge_dump, cap))
    page1 = PG.edge_pages(captures).where(F.col("page") == 1)
    bad = page1.where(F.col("label") != "ok").select("uid", "friendship")
    keyed = ED.edge_quota(captures, inputs.edge_dump, cap).select("uid", "friendship")
    no_page1 = keyed.join(page1.select("uid", "friendship"), ["uid", "friendship"], "left_anti")
    failed = (bad.unionByName(no_page1).select(F.lit("edges").alias("stage"), "uid",
                                               F.lit("page_error").alias("reason")))
    found = rows, missing, CV.collect_reasons(failed)
    return found if accounts is None else tuple(df.join(accounts, "uid", "left_semi").select(df.columns) for df in found)


def edge_ingest(inputs: Tables, store: Store, cap: int = 2000, accounts: DataFrame | None = None) -> DataFrame:
    rows, missing, failures = edge_rows(inputs, store, cap, accounts)
    run_id = new_run_id()
    written = _append_outputs(store, run_id, rows, "edges", failures=failures)
    stored = store.read("missing_edge_pages", MISSING_PAGE_SCHEMA)
    append_run(_unseen(missing.select(*stored.columns), stored), store.path, "missing_edge_pages", run_id)
    return written


# ---------------------------------------------------------------------------------------------
# Posts, comments, replies for one window


def _window_dump_posts(inputs: Tables, accounts: DataFrame, start: str, end: str) -> DataFrame:
    s, e = ST.check_window(start, end)
    day = F.to_date(parse_minute_or_second("date"))
    return (inputs.post_dump.select(clean_id("mid").alias("mid"), read_int_id("uid").alias("uid"),
                                    day.alias("day"))
            .where(F.col("day").between(F.lit(s), F.lit(e)) & F.col("mid").isNotNull())
            .join(accounts, "uid", "left_semi").select("uid", "mid"))


def _stored_window_posts(store: Store, start: str, end: str) -> DataFrame:
    """(uid, mid) of the window's posts that earlier runs appended."""
    s, e = ST.check_window(start, end)
    return (store.read("posts", POST_SCHEMA)
            .where(F.to_date("created_at").between(F.lit(s), F.lit(e))).select("uid", "mid"))


def posts_of_window(inputs: Tables, store: Store, start: str, end: str, new_posts: DataFrame) -> DataFrame:
    """(uid, mid) of the window's new posts and of those that earlier runs or dumps hold for seed accounts."""
    return (new_posts.select("uid", "mid").unionByName(_stored_window_posts(store, start, end))
            .unionByName(_window_dump_posts(inputs, ST.seed_uids(inputs.seed_accounts), start, end)).distinct())


def known_comments(inputs: Tables, store: Store) -> DataFrame:
    """(mid, comment_id, reply_count) of the root comments that earlier runs or dumps hold."""
    return (store.read("comments", COMMENT_SCHEMA).select("mid", "comment_id", "reply_count")
            .unionByName(inputs.comment_dump.select(
                clean_id("mid").alias("mid"), clean_id("comment_id").alias("comment_id"),
                normalize_counts_legacy("reply_count").alias("reply_count"))))


def parse_window(inputs: Tables, store: Store, start: str, end: str, pages: StoredFacts | None = None) -> Parsed:
    """What the pages of a window's posts hold, from the captures or from facts that were stored before."""
    posts = (_window_dump_posts(inputs, ST.seed_uids(inputs.seed_accounts), start, end)
             .unionByName(_stored_window_posts(store, start, end)))
    return Parsed(store.spark, pages or LandedPages(inputs.captures), inputs.post_dump, start, end, posts,
                  known_comments(inputs, store))


def post_rows(inputs: Tables, store: Store, start: str, end: str, parsed: Parsed | None = None):
    """(new posts, ledger rows, failures) of the feed stage for pending accounts and the window."""
    parsed = parsed or parse_window(inputs, store, start, end)
    parsed.prepare(*POST_NEEDS)
    ledger = store.ledger(inputs)
    accounts = ST.pending_accounts(inputs.seed_accounts, ledger, "weibo", start, end)
    cards = parsed.window_cards(start, end).join(accounts, "uid", "left_semi")
    kept = cards.join(parsed.feed_cutoff().select("capture_id"), "capture_id", "left_semi")
    assembled = PS.assemble_posts(None, kept, parsed.ok_longtext_mids(), parsed.texts())
    stored_mids = (inputs.post_dump.select(F.trim("mid").alias("mid"))
                   .unionByName(store.read("posts", POST_SCHEMA).select("mid")))
    rows = assembled.join(stored_mids, "mid", "left_anti")
    status = (parsed.feed_status()
              .where((F.col("start_time") == start) & (F.col("end_time") == end))
              .groupBy("uid").agg(F.bool_and("ended").alias("ended")))
    good_mids = assembled.select("mid").unionByName(stored_mids).distinct()
    unassembled = (kept.select("uid", "mid").join(good_mids, "mid", "left_anti")
                   .select("uid").distinct())
    finished = (accounts.join(status.where(F.col("ended")), "uid", "left_semi")
                .join(unassembled, "uid", "left_anti"))
    window_cards = cards.select("uid", "mid").distinct()
    reasons = CV.weibo_reasons(accounts, parsed.feed_status(), window_cards, parsed.ok_longtext_mids(), start, end)
    failures = _settle(accounts, finished, reasons, "weibo", "post_incomplete")
    return rows, CV.ledger_rows(finished, "weibo", start, end), failures


def post_ingest(inputs: Tables, store: Store, start: str, end: str,
                parsed: Parsed | None = None) -> DataFrame:
    rows, ledger, failures = post_rows(inputs, store, start, end, parsed)
    return _append_outputs(store, new_run_id(), rows, "posts", ledger, failures, start, end)


def comment_rows(inputs: Tables, store: Store, start: str, end: str, new_posts: DataFrame,
                 parsed: Parsed | None = None):
    """(new root comments, ledger rows, failures, window posts) for the window's posts."""
    parsed = parsed or parse_window(inputs, store, start, end)
    ledger = store.ledger(inputs)
    accounts = ST.pending_accounts(inputs.seed_accounts, ledger, "first_comment", start, end)
    posts = (new_posts.select("uid", "mid").unionByName(_stored_window_posts(store, start, end))
             .unionByName(_window_dump_posts(inputs, accounts, start, end)).distinct())
    root = parsed.root_comments().withColumnRenamed("parent", "mid")
    candidates = root.join(posts.select("mid"), "mid", "left_semi")
    stored = (ST.stored_comment_keys(inputs.comment_dump)
              .unionByName(store.read("comments", COMMENT_SCHEMA).select("mid", "comment_id")))
    names = [f.split(" ")[0] for f in COMMENT_SCHEMA.split(", ")]
    rows = candidates.join(stored, ["mid", "comment_id"], "left_anti").select(*names)
    chains = parsed.root_chains()
    finished = CV.all_posts_done(accounts, posts.join(accounts, "uid", "left_semi"),
                                 parsed.root_chain_done())
    failures = _settle(accounts, finished, CV.comment_reasons(posts, accounts, chains), "first_comment",
                       "comment_incomplete")
    return rows, CV.ledger_rows(finished, "first_comment", start, end), failures, posts


def comment_ingest(inputs: Tables, store: Store, start: str, end: str,
                   new_posts: DataFrame | None = None, parsed: Parsed | None = None) -> DataFrame:
    parsed = parsed or parse_window(inputs, store, start, end)
    parsed.prepare(*(POST_NEEDS if new_posts is None else ()), *COMMENT_NEEDS)
    if new_posts is None:
        new_posts, _, _ = post_rows(inputs, store, start, end, parsed)
    rows, ledger, failures, _ = comment_rows(inputs, store, start, end, new_posts, parsed)
    return _append_outputs(store, new_run_id(), rows, "comments", ledger, failures, start, end)


def reply_rows(inputs: Tables, store: Store, start: str, end: str, new_posts: DataFrame,
               new_comments: DataFrame, parsed: Parsed | None = None):
    """(new replies, ledger rows, failures, (uid, first_comment_id) looked at) under the window's root comments."""
    parsed = parsed or parse_window(inputs, store, start, end)
    ledger = store.ledger(inputs)
    accounts = ST.pending_accounts(inputs.seed_accounts, ledger, "second_comment", start, end)
    posts = posts_of_window(inputs, store, start, end, new_posts)
    roots = new_comments.select("mid", "comment_id", "reply_count").unionByName(known_comments(inputs, store))
    # A comment without replies has no reply page; an unknown count may hide some.
    parents = (roots.groupBy("mid", "comment_id")
               .agg(F.bool_and(F.coalesce(F.col("reply_count") == 0, F.lit(False))).alias("no_replies"))
               .join(posts, "mid").select("uid", F.col("comment_id").alias("first_comment_id"), "no_replies"))
    replies = parsed.reply_comments().withColumnRenamed("parent", "first_comment_id")
    candidates = replies.join(parents.select("first_comment_id"), "first_comment_id", "left_semi")
    stored = (inputs.reply_store.select("first_comment_id", "comment_id")
              .unionByName(store.read("replies", REPLY_SCHEMA).select("first_comment_id", "comment_id")))
    names = [f.split(" ")[0] for f in REPLY_SCHEMA.split(", ")]
    rows = candidates.join(stored, ["first_comment_id", "comment_id"], "left_anti").select(*names)
    done = parsed.reply_chains().select(
        F.col("parent").alias("mid"), F.col("complete").alias("done"))
    per_parent = parents.where(~F.col("no_replies")).select("uid", F.col("first_comment_id").alias("mid"))
    finished = CV.all_posts_done(accounts, per_parent.join(accounts, "uid", "left_semi"), done)
    none = accounts.limit(0).select(F.lit("").alias("stage"), "uid", F.lit("").alias("reason"))
    failures = _settle(accounts, finished, none, "second_comment", "reply_incomplete")
    return rows, CV.ledger_rows(finished, "second_comment", start, end), failures, parents


def reply_ingest(inputs: Tables, store: Store, start: str, end: str,
                 new_posts: DataFrame | None = None, new_comments: DataFrame | None = None,
                 parsed: Parsed | None = None) -> DataFrame:
    parsed = parsed or parse_window(inputs, store, start, end)
    parsed.prepare(*(POST_NEEDS if new_posts is None else ()), *COMMENT_NEEDS, *REPLY_NEEDS)
    if new_posts is None:
        new_posts, _, _ = post_rows(inputs, store, start, end, parsed)
    if new_comments is None:
        new_comments, _, _, _ = comment_rows(inputs, store, start, end, new_posts, parsed)
    rows, ledger, failures, _ = reply_rows(inputs, store, start, end, new_posts, new_comments, parsed)
    return _append_outputs(store, new_run_id(), rows, "replies", ledger, failures, start, end)


def window_crawl_run(inputs: Tables, store: Store, start: str, end: str) -> DataFrame:
    """Run the post, comment and reply stages in order for a window, then report progress.

    Each stage appends its rows, then its ledger rows, then its failures, before the next stage
    starts; the later stages take the rows the earlier ones wrote (read back from storage).
    """
    parsed = parse_window(inputs, store, start, end)
    parsed.prepare(*POST_NEEDS, *COMMENT_NEEDS, *REPLY_NEEDS)
    posts = post_ingest(inputs, store, start, end, parsed)
    comments = comment_ingest(inputs, store, start, end, posts, parsed)
    reply_ingest(inputs, store, start, end, posts, comments, parsed)
    return ST.stage_progress(inputs.seed_accounts, replace(store, skip_finished=True).ledger(inputs), start, end)


class AccountTables(Tables):
    """Input tables with other accounts in the place of the seed list."""

    def __init__(self, inputs: Tables, accounts: DataFrame):
        super().__init__(inputs.spark, inputs.folder)
        self.seed_accounts = accounts


def board_crawl_run(inputs: Tables, store: Store, date: str, period_type: str, cap: int, start: str,
                    end: str) -> DataFrame:
    """From one ranking date to everything stored about its accounts.

    Appends the rankings of the date, then profiles, edges, and the window's posts, comments and
    replies of every account ranked on it. Returns, per stage, the accounts, the rows appended and the
    accounts that failed.
    """
    written = {"rankings": ranking_ingest(inputs, store, date, period_type)}
    ranked = (inputs.board_history.select("date", "period_type", "uid")
              .unionByName(store.read("rankings", RANKING_SCHEMA).select("date", "period_type", "uid")))
    accounts = cut_lineage(RK.distinct_ranked_accounts(ranked, date, period_type).select("uid"), "accounts")
    inputs = AccountTables(inputs, accounts)
    written["profiles"] = profile_ingest(inputs, store)
    written["edges"] = edge_ingest(inputs, store, cap, accounts)
    parsed = parse_window(inputs, store, start, end)
    parsed.prepare(*POST_NEEDS, *COMMENT_NEEDS, *REPLY_NEEDS)
    written["posts"] = post_ingest(inputs, store, start, end, parsed)
    written["comments"] = comment_ingest(inputs, store, start, end, written["posts"], parsed)
    written["replies"] = reply_ingest(inputs, store, start, end, written["posts"], written["comments"], parsed)
    total = accounts.count()
    report = [(stage, total, rows.count(),
               store.failed[stage].select("uid").distinct().count() if stage in store.failed else 0)
              for stage, rows in written.items()]
    return store.spark.createDataFrame(report, "stage string, total bigint, appended bigint, failed bigint")


# ---------------------------------------------------------------------------------------------
# Legacy back-fill


# Target table -> its dump, the dump's cleaning rules and the declared columns.
BACKFILLS = {
    "profiles": ("profile_dump", LG.clean_profile_dump, CF.PROFILES),
    "edges": ("edge_dump", LG.clean_edge_dump, CF.EDGES),
    "posts": ("post_dump", LG.clean_post_dump, CF.POSTS),
    "comments": ("comment_dump", LG.clean_comment_dump, CF.COMMENTS),
}


def _backfill(store: Store, dumps: dict[str, DataFrame], per: list[str]) -> DataFrame:
    """Clean the dumps, check them against the stored schemas and append what conforms.

    Rejected rows are written with their reasons. Returns, per target and the columns ``per``, the
    rows read, dropped by cleaning, rejected by the schema and appended. Repeats are not merged: a
    rerun appends again.
    """
    run_id = new_run_id()
    results = []
    for target, (name, clean, fields) in BACKFILLS.items():
        dump = dumps[name]
        conformed = CF.conform(clean(dump, keep=("source_file",)), fields, keep=["spider_time", "source_file"])
        checked = append_run(conformed, store.path, f"backfill_checked/{target}", run_id)
        # Accepted rows join the same stored table the ingests append to, with their snapshot date.
        schema = spark_schema(store.spark, STORED_SCHEMAS[target])
        accepted = CF.accepted(checked).select(
            *[F.col(f.name).cast(f.dataType) for f in schema.fields], "spider_time")
        append_run(accepted, store.path, target, f"backfill-{run_id}")
        append_run(CF.rejected(checked), store.path, f"rejected/{target}", run_id)
        # One aggregate over the dump rows and the checked rows gives all four counts.
        tagged = (dump.select("source_file", F.lit(True).alias("is_read"), F.lit(False).alias("is_rejected"))
                  .unionByName(checked.select("source_file", F.lit(False).alias("is_read"),
                                              (F.size("reasons") > 0).alias("is_rejected"))))
        counts = tagged.groupBy(*per).agg(F.count_if("is_read").alias("read"),
                                          F.count_if(~F.col("is_read")).alias("kept"),
                                          F.count_if("is_rejected").alias("rejected"))
        results.append(counts.select(
            F.lit(target).alias("target"), *per, "read", (F.col("read") - F.col("kept")).alias("dropped"),
            "rejected", (F.col("kept") - F.col("rejected")).alias("appended")))
    return reduce(DataFrame.unionByName, results)


def legacy_backfill(inputs: Tables, store: Store) -> DataFrame:
    """Back-fill the stored tables from the dump tables; counts per target."""
    return _backfill(store, {name: getattr(inputs, name) for name, _, _ in BACKFILLS.values()}, per=[])


def csv_backfill(store: Store, folders: dict[str, str]) -> DataFrame:
    """Back-fill the stored tables from CSV dump files; counts per target and file.

    ``folders`` names the folder that holds each dump's files, at any depth. Profile dumps are separated
    by commas, the others by tabs.
    """
    dumps = {name: scan_dumps(store.spark, path, "," if name == "profile_dump" else "\t")
             for name, path in folders.items()}
    return _backfill(store, dumps, per=["source_file"]).select(
        "target", "source_file", snapshot_date("source_file").alias("spider_time"), "read", "dropped",
        "rejected", "appended")


# DuckDB SQL stating what a first run of the profile and ranking ingests appends (empty store).


def profile_ingest_sql(assembled_sql: str, new_profiles_sql: str) -> str:
    return (f"SELECT * FROM ({assembled_sql}) a WHERE a.screen_name IS NOT NULL "
            f"AND a.uid IN (SELECT uid FROM ({new_profiles_sql}))")


def ranking_ingest_sql(head_and_tail_ctes: str, rank_cols: str) -> str:
    """``head_and_tail_ctes`` defines cats, head and tail; ${date} and ${period_type} select the period."""
    return f"""
WITH {head_and_tail_ctes},
full_boards AS (SELECT field_id FROM board_history WHERE "date" = '${{date}}' AND period_type = '${{period_type}}'
                GROUP BY field_id HAVING count(*) >= 100),
boards AS (SELECT field_id, field_name FROM cats
           WHERE "date" = '${{date}}' AND period_type = '${{period_type}}'
             AND field_id NOT IN (SELECT field_id FROM full_boards)),
entries AS (
  SELECT u."date", u.period_type, u.field_id, b.field_name, u.uid, u.screen_name, u.score, u.curr_rank,
         u.last_rank, u.rank_up_down
  FROM (SELECT {rank_cols} FROM head WHERE NOT newcomer UNION ALL SELECT {rank_cols} FROM tail) u
  JOIN boards b USING (field_id)
  WHERE u."date" = '${{date}}' AND u.period_type = '${{period_type}}' AND u.uid IS NOT NULL),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY field_id, uid
                                                    ORDER BY curr_rank NULLS LAST, score DESC NULLS LAST) AS r
                        FROM entries) WHERE r = 1)
SELECT "date", period_type, field_id, field_name, uid, screen_name, score, curr_rank, last_rank, rank_up_down
FROM best b
WHERE NOT EXISTS (SELECT 1 FROM board_history h WHERE h."date" = '${{date}}' AND h.period_type = '${{period_type}}'
                  AND h.field_id = b.field_id AND h.uid = b.uid)
"""


def edge_ingest_sql(page_cap_sql: str, follow_edges_sql: str) -> str:
    """First-run edges: users of the kept pages, one per (friendship, uid, id), not in the dumps."""
    return f"""
WITH kept AS ({page_cap_sql}),
edges AS (SELECT e.* FROM ({follow_edges_sql}) e JOIN kept k USING (uid, friendship, page)
          WHERE e.id IS NOT NULL),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY friendship, uid, id ORDER BY page, position) AS r
                        FROM edges) WHERE r = 1),
stored AS (
  SELECT CASE WHEN regexp_full_match(trim(o), '-?\\d+') THEN try_cast(trim(o) AS BIGINT) END AS uid, friendship,
         CASE WHEN regexp_full_match(trim(id), '-?\\d+') THEN try_cast(trim(id) AS BIGINT) END AS id
  FROM (SELECT *, CASE WHEN starts_with(regexp_extract(source_file, '[^/]*$'), 'fans-') THEN 'fans'
                       WHEN starts_with(regexp_extract(source_file, '[^/]*$'), 'followers-') THEN 'followers' END
                    AS friendship,
               CASE WHEN starts_with(regexp_extract(source_file, '[^/]*$'), 'fans-') THEN followers_id
                    ELSE fans_id END AS o
        FROM edge_dump))
SELECT {", ".join(["friendship", "uid", *ED.EDGE_FIELDS, "status_total_cnt"])} FROM best b
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.uid = b.uid AND s.friendship = b.friendship AND s.id = b.id)
"""


def legacy_backfill_sql(targets: dict[str, tuple[str, str, str]]) -> str:
    """Per target: (dump table, cleaned-rows SQL, conformed-rows SQL) -> read, dropped, rejected, appended."""
    parts = []
    for target, (dump, cleaned, conformed) in targets.items():
        parts.append(f"""
SELECT '{target}' AS target, r.n AS "read", r.n - c.n AS dropped, j.n AS rejected, c.n - j.n AS appended
FROM (SELECT count(*) AS n FROM {dump}) r, (SELECT count(*) AS n FROM ({cleaned})) c,
     (SELECT count(*) AS n FROM ({conformed}) WHERE len(reasons) > 0) j""")
    return " UNION ALL ".join(parts)


def post_ingest_sql(assemble_posts_sql, feed_cutoff_sql: str, pending_sql: str) -> str:
    """First-run posts: kept, unpinned window cards of pending accounts, assembled, not yet stored."""
    card_filter = (f"capture_id IN (SELECT capture_id FROM ({feed_cutoff_sql}) "
                   f"WHERE start_time = '${{start}}' AND end_time = '${{end}}') "
                   f"AND uid IN (SELECT uid FROM ({pending_sql}))")
    return (f"SELECT * FROM ({assemble_posts_sql(card_filter)}) a "
            f"WHERE a.mid NOT IN (SELECT trim(mid) FROM post_dump WHERE mid IS NOT NULL)")


def comment_ingest_sql(post_ingest_sql_text: str, root_sql: str, root_authors_sql: str,
                       pending_sql: str) -> str:
    """First-run root comments under the window's new posts and stored posts of pending accounts."""
    names = [f.split(" ")[0] for f in COMMENT_SCHEMA.split(", ")]
    cols = ", ".join(f"x.{n}" if n not in ("uid", "screen_name", "home_url", "gender", "weibo_count",
                                          "verified", "verified_type", "verified_type_ext",
                                          "verified_reason", "description", "mbtype", "urank", "mbrank",
                                          "followers_count", "fans_count") else f"y.{n}" for n in names)
    return f"""
WITH x AS ({root_sql}), y AS ({root_authors_sql}),
dump_posts AS (
  SELECT trim(split_part(trim(mid), '.', 1)) AS mid,
         CASE WHEN regexp_full_match(trim(uid), '-?\\d+') THEN try_cast(trim(uid) AS BIGINT) END AS uid,
         CAST(CASE WHEN regexp_full_match("date", '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}(:\\d{{2}})?')
              THEN try_strptime("date", ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END AS DATE) AS day
  FROM post_dump),
posts AS (
  SELECT mid FROM ({post_ingest_sql_text})
  UNION SELECT mid FROM dump_posts
  WHERE mid IS NOT NULL AND day BETWEEN DATE '${{start}}' AND DATE '${{end}}'
    AND uid IN (SELECT uid FROM ({pending_sql}))),
stored AS (SELECT DISTINCT trim(split_part(trim(mid), '.', 1)) AS mid,
                  trim(split_part(trim(comment_id), '.', 1)) AS comment_id FROM comment_dump)
SELECT {cols}
FROM x JOIN y ON y.parent = x.mid AND y.comment_id = x.comment_id
WHERE x.mid IN (SELECT mid FROM posts)
  AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.mid = x.mid AND s.comment_id = x.comment_id)
"""


def reply_ingest_sql(post_ingest_sql_text: str, comment_ingest_sql_text: str, reply_sql: str,
                     reply_authors_sql: str) -> str:
    """First-run replies under the window's new root comments and stored root comments of its posts."""
    names = [f.split(" ")[0] for f in REPLY_SCHEMA.split(", ")]
    author = {"uid", "screen_name", "home_url", "gender", "weibo_count", "verified", "verified_type",
              "verified_type_ext", "verified_reason", "description", "mbtype", "urank", "mbrank",
              "followers_count", "fans_count"}
    cols = ", ".join(f"y.{n}" if n in author else f"x.{n}" for n in names)
    return f"""
WITH x AS ({reply_sql}), y AS ({reply_authors_sql}),
dump_posts AS (
  SELECT trim(split_part(trim(mid), '.', 1)) AS mid,
         CASE WHEN regexp_full_match(trim(uid), '-?\\d+') THEN try_cast(trim(uid) AS BIGINT) END AS uid,
         CAST(CASE WHEN regexp_full_match("date", '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}(:\\d{{2}})?')
              THEN try_strptime("date", ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END AS DATE) AS day
  FROM post_dump),
posts AS (
  SELECT mid FROM ({post_ingest_sql_text})
  UNION SELECT mid FROM dump_posts
  WHERE mid IS NOT NULL AND day BETWEEN DATE '${{start}}' AND DATE '${{end}}'
    AND uid IN (SELECT uid FROM seed_accounts WHERE uid IS NOT NULL)),
roots AS (
  SELECT mid, comment_id FROM ({comment_ingest_sql_text})
  UNION SELECT trim(split_part(trim(mid), '.', 1)), trim(split_part(trim(comment_id), '.', 1)) FROM comment_dump),
parents AS (SELECT DISTINCT comment_id AS first_comment_id FROM roots WHERE mid IN (SELECT mid FROM posts))
SELECT {cols}
FROM x JOIN y ON y.parent = x.first_comment_id AND y.comment_id = x.comment_id
WHERE x.first_comment_id IN (SELECT first_comment_id FROM parents)
  AND NOT EXISTS (SELECT 1 FROM reply_store s
                  WHERE s.first_comment_id = x.first_comment_id AND s.comment_id = x.comment_id)
"""

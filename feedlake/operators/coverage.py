"""Coverage bookkeeping: which accounts finished a stage for a window, and why others did not.

Every rule is a join from the accounts to per-post or per-page facts followed by a grouped
boolean or a grouped set of reasons; no per-account loop runs on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators import comments as CM
from feedlake.operators import paging as PG
from feedlake.operators import posts as PS
from feedlake.operators import profiles as PF
from feedlake.operators.stored import check_window, pending_accounts, posts_in_window, seed_uids
from feedlake.sources.captures import good, of_kind, request_keys

ORG_GRADE = PF.ORG_GRADE


def ledger_rows(accounts: DataFrame, stage: str, start: str, end: str) -> DataFrame:
    """Ledger rows (start_date, end_date, info_type, uid) for the given accounts."""
    s, e = check_window(start, end)
    return accounts.select(F.lit(s).alias("start_date"), F.lit(e).alias("end_date"),
                           F.lit(stage).alias("info_type"), F.col("uid").cast("bigint"))


def all_posts_done(accounts: DataFrame, posts: DataFrame, done: DataFrame) -> DataFrame:
    """Accounts all of whose posts are done (accounts without posts included).

    ``posts`` has (uid, mid); ``done`` has (mid, done). A post missing from ``done`` is not done.
    """
    flags = (posts.join(done, "mid", "left")
             .groupBy("uid").agg(F.bool_and(F.coalesce("done", F.lit(False))).alias("all_done")))
    return (accounts.join(flags, "uid", "left")
            .where(F.coalesce("all_done", F.lit(True))).select("uid"))


def root_chain_done(captures: DataFrame, chains: DataFrame | None = None) -> DataFrame:
    chains = PG.comment_cursor_chain(captures) if chains is None else chains
    return chains.where(F.col("level") == "root").select(F.col("parent").alias("mid"),
                                                          F.col("complete").alias("done"))


def completion_ledger(captures: DataFrame, seed_accounts: DataFrame, ledger: DataFrame,
                      post_dump: DataFrame, start: str, end: str) -> DataFrame:
    """Ledger rows for accounts whose root-comment stage fully succeeded for the window."""
    accounts = pending_accounts(seed_accounts, ledger, "first_comment", start, end)
    posts = posts_in_window(post_dump, accounts, start, end).select("uid", "mid")
    finished = all_posts_done(accounts, posts, root_chain_done(captures))
    return ledger_rows(finished, "first_comment", start, end)


def _reasons(uids: DataFrame, stage: str, reason: str) -> DataFrame:
    return uids.select(F.lit(stage).alias("stage"), "uid", F.lit(reason).alias("reason"))


def profile_reasons(captures: DataFrame, accounts: DataFrame) -> DataFrame:
    """Why an account's profile cannot be built: no_home, no_page_id, no_about, no_info."""
    homes = PF.home_pages(captures, counters=False).select("uid", "page_id", "grade_code")
    # An account without a verification icon has no grade and is no organisation.
    org = F.coalesce(PF.grade_name(F.col("grade_code")) == ORG_GRADE, F.lit(False))
    abouts = request_keys(good(of_kind(captures, "about"))).select("uid").distinct()
    infos = request_keys(good(of_kind(captures, "info"))).select("page_id").distinct()
    with_home = accounts.join(homes, "uid")
    no_home = accounts.join(homes, "uid", "left_anti")
    no_page_id = with_home.where(~org & F.col("page_id").isNull()).select("uid")
    no_about = with_home.where(org).join(abouts, "uid", "left_anti").select("uid")
    no_info = (with_home.where(~org & F.col("page_id").isNotNull())
               .join(infos, "page_id", "left_anti").select("uid"))
    return (_reasons(no_home, "profile", "no_home").unionByName(_reasons(no_page_id, "profile", "no_page_id"))
            .unionByName(_reasons(no_about, "profile", "no_about"))
            .unionByName(_reasons(no_info, "profile", "no_info")))


def edge_reasons(captures: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts with a follow-list capture labelled error, failed attempts included."""
    labelled = CM.with_label(request_keys(of_kind(captures, "edges_json")))
    bad = labelled.where("label = 'error'").select("uid").distinct()
    return _reasons(accounts.join(bad, "uid", "left_semi"), "edges", "page_error")


def window_post_cards(cards: DataFrame, start: str, end: str) -> DataFrame:
    """(uid, mid) of unpinned cards with a mid on the window's feed pages."""
    cards = PS.drop_pinned_cards(PS.window_cards(cards, start, end))
    return cards.select("uid", "mid").distinct()


def weibo_reasons(accounts: DataFrame, feed_status: DataFrame, cards: DataFrame,
                  ok_mids: DataFrame, start: str, end: str) -> DataFrame:
    """feed_incomplete and longtext_error for the window's feed stage.

    ``feed_status`` has (page_id, start_time, end_time, uid, ended); ``cards`` has the window's
    (uid, mid); ``ok_mids`` the mids with a usable long text.
    """
    check_window(start, end)
    status = (feed_status.where((F.col("start_time") == start) & (F.col("end_time") == end))
              .groupBy("uid").agg(F.bool_and("ended").alias("ended")))
    incomplete = (accounts.join(status, "uid", "left")
                  .where(~F.coalesce("ended", F.lit(False))).select("uid"))
    no_text = (cards.join(ok_mids, "mid", "left_anti")
               .join(accounts, "uid", "left_semi").select("uid").distinct())
    return (_reasons(incomplete, "weibo", "feed_incomplete")
            .unionByName(_reasons(no_text, "weibo", "longtext_error")))


def comment_reasons(posts: DataFrame, accounts: DataFrame, chains: DataFrame) -> DataFrame:
    """Accounts with a post whose root cursor chain is missing or incomplete."""
    done = chains.where(F.col("level") == "root").select(F.col("parent").alias("mid"), "complete")
    bad = (posts.join(accounts, "uid", "left_semi").join(done, "mid", "left")
           .where(~F.coalesce("complete", F.lit(False))).select("uid").distinct())
    return _reasons(bad, "first_comment", "comment_incomplete")


def reply_reasons(posts: DataFrame, accounts: DataFrame, root: DataFrame, chains: DataFrame) -> DataFrame:
    """Accounts with a replied-to root comment whose reply chain is missing or incomplete."""
    done = chains.where(F.col("level") == "reply").select(F.col("parent").alias("comment_id"),
                                                           "complete")
    replied = (root.where(F.col("reply_count") > 0).select("mid", "comment_id")
               .join(posts.join(accounts, "uid", "left_semi"), "mid"))
    bad = (replied.join(done, "comment_id", "left").where(~F.coalesce("complete", F.lit(False)))
           .select("uid").distinct())
    return _reasons(bad, "second_comment", "reply_incomplete")


def collect_reasons(reasons: DataFrame) -> DataFrame:
    """One row per (stage, uid) with its distinct reasons sorted (a handful per account)."""
    return (reasons.groupBy("stage", "uid")
            .agg(F.sort_array(F.collect_set("reason")).alias("reasons")))


def failed_accounts(captures: DataFrame, seed_accounts: DataFrame, post_dump: DataFrame,
                    start: str, end: str, parsed=None) -> DataFrame:
    """Dead-letter table: per stage and seed account, the sorted reasons it could not finish.

    ``parsed`` (a :class:`feedlake.plans.parsed.Parsed`) supplies already parsed cards, feed
    status, chains and comments; without it they are derived from the captures here.
    """
    accounts = seed_uids(seed_accounts)
    if parsed is None:
        cards_all = PS.feed_card_rows(captures)
        parts = PS.feed_parts(captures, post_dump)
        status = PS.feed_status(captures, post_dump, parts)
        ok_mids = PS.ok_longtext_mids(captures)
        chains = PG.comment_cursor_chain(captures)
        root = CM.root_comments(captures)
    else:
        cards_all, status = parsed.cards(), parsed.feed_status()
        ok_mids, chains = parsed.ok_longtext_mids(), parsed.chains()
        root = parsed.root_comments().withColumnRenamed("parent", "mid")
    cards = window_post_cards(cards_all, start, end).join(accounts, "uid", "left_semi")
    reasons = (profile_reasons(captures, accounts)
               .unionByName(edge_reasons(captures, accounts))
               .unionByName(weibo_reasons(accounts, status, cards, ok_mids, start, end))
               .unionByName(comment_reasons(cards, accounts, chains))
               .unionByName(reply_reasons(cards, accounts, root, chains)))
    return collect_reasons(reasons)


def completion_ledger_sql(chain_sql: str, posts_sql: str, pending_sql: str) -> str:
    """DuckDB SQL: pending accounts whose every window post has a complete root cursor chain."""
    return f"""
WITH chain AS ({chain_sql}), posts AS ({posts_sql}), pending AS ({pending_sql})
SELECT DATE '${{start}}' AS start_date, DATE '${{end}}' AS end_date, 'first_comment' AS info_type, p.uid
FROM pending p
WHERE NOT EXISTS (
  SELECT 1 FROM posts x LEFT JOIN chain c ON c.level = 'root' AND c.parent = x.mid
  WHERE x.uid = p.uid AND NOT coalesce(c.complete, false))
"""

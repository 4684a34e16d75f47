"""Discussions landed with their reply links: reply trees and the accounts that lead them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.session import cut_lineage

# Share of its influence that an account passes on to the accounts it answers.
DAMPING = 0.85
# Largest relative error of an influence value.
TOLERANCE = 5e-4
# Steps of the influence sums per written round.
STEPS_PER_ROUND = 4


def reply_roots(comments: DataFrame) -> DataFrame:
    """The root comment of every reply, with the number of links up to it.

    Pointer jumping: each round doubles the links that every reply has followed, so a chain of n
    answers takes log2(n) rounds. Replies whose links end at an unknown comment are dropped when they
    get there. Every reply n links deep has one above it at each smaller depth, so a round in which
    none arrives leaves only replies in circles, which are dropped too.
    """
    links = comments.select("comment_id", "reply_to").dropDuplicates(["comment_id"])
    state = cut_lineage(links.select("comment_id", F.coalesce("reply_to", "comment_id").alias("above"),
                                     F.when(F.col("reply_to").isNull(), 0).otherwise(1).cast("bigint").alias("depth"),
                                     F.col("reply_to").isNull().alias("at_root")), "reply-links")
    waiting = state.where(~F.col("at_root")).count()
    while waiting:
        above = state.select(F.col("comment_id").alias("above"), F.col("above").alias("next"),
                             F.col("depth").alias("more"), F.col("at_root").alias("arrived"))
        moved = state.where(~F.col("at_root")).join(above, "above").select(
            "comment_id", F.col("next").alias("above"), (F.col("depth") + F.col("more")).alias("depth"),
            F.col("arrived").alias("at_root"))
        state = cut_lineage(state.where("at_root").unionByName(moved), "reply-links")
        before, waiting = waiting, state.where(~F.col("at_root")).count()
        if waiting == before:
            break
    return state.where(F.col("at_root") & (F.col("depth") > 0)).select(
        "comment_id", F.col("above").alias("root_id"), "depth")


def comment_threads(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per root comment: replies at all levels, the deepest one, and the share by the post's author.

    Replies are counted per (root, account) first, so a viral thread is spread over many tasks.
    """
    comments = comments.select("comment_id", "mid", "reply_to", "uid").dropDuplicates(["comment_id"])
    by_account = (reply_roots(comments).join(comments.select("comment_id", "uid"), "comment_id")
                  .groupBy("root_id", "uid").agg(F.count("*").alias("n"), F.max("depth").alias("depth")))
    roots = (comments.where(F.col("reply_to").isNull()).select(F.col("comment_id").alias("root_id"), "mid")
             .join(posts.select("mid", F.col("uid").alias("author")), "mid", "left"))
    by_author = F.when(F.col("uid") == F.col("author"), F.col("n")).otherwise(0)
    per_root = (by_account.join(roots.select("root_id", "author"), "root_id").groupBy("root_id")
                .agg(F.sum("n").alias("replies"), F.max("depth").alias("depth"), F.sum(by_author).alias("by_author")))
    none = F.lit(0).cast("bigint")
    known = F.col("author").isNotNull()
    return (roots.join(per_root, "root_id", "left")
            .select(F.col("root_id").alias("comment_id"), "mid", F.coalesce("replies", none).alias("replies"),
                    F.coalesce("depth", none).alias("depth"),
                    F.when(known, F.coalesce("by_author", none)).alias("author_replies"),
                    F.when(known, F.col("by_author") / F.col("replies")).alias("author_share")))


def answer_pairs(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Distinct (src, dst): account src answered a comment of dst, or commented on a post of dst."""
    comments = comments.select("comment_id", "mid", "reply_to", F.col("uid").alias("src"))
    written = comments.where(F.col("src").isNotNull())
    authors = (comments.where(F.col("src").isNotNull()).select(F.col("comment_id").alias("reply_to"),
                                                               F.col("src").alias("dst")).distinct())
    answers = written.select("reply_to", "src").distinct().join(authors, "reply_to")
    owners = posts.where(F.col("uid").isNotNull()).select("mid", F.col("uid").alias("dst")).distinct()
    remarks = written.where(F.col("reply_to").isNull()).select("mid", "src").distinct().join(owners, "mid")
    return (answers.select("src", "dst").unionByName(remarks.select("src", "dst"))
            .where(F.col("src") != F.col("dst")).distinct())


def influence_step(pairs: DataFrame, state: DataFrame) -> DataFrame:
    """``state`` after every account has passed on what the step before added to its value.

    Both joins shuffle. A broadcast goes through the driver, and one in each of the many steps adds up there.
    """
    added = state.where("added > 0").select(F.col("uid").alias("src"), "added")
    passed = (pairs.join(added.hint("merge"), "src")
              .groupBy(F.col("dst").alias("uid")).agg(F.sum(F.col("added") * F.col("share")).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    return state.join(passed.hint("merge"), "uid", "left").select(
        "uid", "answered_by", (F.col("value") + more).alias("value"), more.alias("added"))


def reply_influence(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Influence of each account in discussions: answers by influential accounts count for more.

    The values are PageRank over :func:`answer_pairs` and add up to 1. Accounts that answer nobody
    share theirs with all, which only scales every value alike; so the sums
    ``value(b) = 1 + 0.85 * sum(value(a) / answered(a))`` are built up from 1, and scaled at the end.
    What a step adds to any value bounds what all later steps can add, relative to the value: once no
    value grows by more than ``TOLERANCE``, all are that close to the solution.
    """
    pairs = cut_lineage(answer_pairs(posts, comments), "answer-pairs")
    share = pairs.groupBy("src").agg((F.lit(DAMPING) / F.count("*")).alias("share"))
    pairs = cut_lineage(pairs.join(share, "src"), "answer-pairs")
    answered = pairs.groupBy(F.col("dst").alias("uid")).agg(F.count("*").alias("answered_by"))
    accounts = (pairs.select(F.col("src").alias("uid")).distinct().join(answered, "uid", "full")
                .select("uid", F.coalesce("answered_by", F.lit(0).cast("bigint")).alias("answered_by")))
    one = F.lit(1.0)
    state = cut_lineage(accounts.select("uid", "answered_by", one.alias("value"), one.alias("added")), "influence")
    while (state.agg(F.max("added")).first()[0] or 0.0) > TOLERANCE:
        for _ in range(STEPS_PER_ROUND):
            state = influence_step(pairs, state)
        state = cut_lineage(state, "influence")
    total = state.agg(F.sum("value")).first()[0]
    return state.select("uid", (F.col("value") / F.lit(total)).alias("influence"), "answered_by")


def discussion_circles(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per account, how often those it talks with also talk with each other.

    Two accounts are partners if each has answered the other. Every pair points from the account with
    fewer partners to the one with more. An account then points to few others even when very many are its
    partners, so looking at the pairs it points to finds every circle of three once, at a bounded cost.
    """
    pairs = answer_pairs(posts, comments)
    mutual = cut_lineage(pairs.join(pairs.select(F.col("src").alias("dst"), F.col("dst").alias("src")), ["src", "dst"],
                                    "left_semi"), "partners")
    partners = mutual.groupBy(F.col("src").alias("uid")).agg(F.count("*").alias("partners"))
    ranks = partners.select("uid", F.struct("partners", "uid").alias("rank"))
    pointed = (mutual.join(ranks.select(F.col("uid").alias("src"), F.col("rank").alias("a")), "src")
               .join(ranks.select(F.col("uid").alias("dst"), F.col("rank").alias("b")), "dst").where("a < b"))
    pointed = cut_lineage(pointed.select("a", "b"), "pointed-partners")
    corners = pointed.join(pointed.select("a", F.col("b").alias("c")), "a").where("b < c")
    closed = corners.join(pointed.select(F.col("a").alias("b"), F.col("b").alias("c")), ["b", "c"], "left_semi")
    circles = (closed.select(F.explode(F.array("a.uid", "b.uid", "c.uid")).alias("uid"))
               .groupBy("uid").agg(F.count("*").alias("circles")))
    n = F.col("partners")
    return (partners.join(circles, "uid", "left").withColumn("circles", F.coalesce("circles", F.lit(0)))
            .withColumn("closeness", F.when(n > 1, F.col("circles") / (n * (n - 1) / 2))))


# DuckDB SQL stating the circles by trying all pairs of an account's partners.
DISCUSSION_CIRCLES_SQL = """
WITH c AS (SELECT DISTINCT comment_id, mid, reply_to, uid FROM thread_comments WHERE uid IS NOT NULL),
said AS (SELECT a.uid AS src, b.uid AS dst FROM c a JOIN c b ON a.reply_to = b.comment_id
         UNION SELECT a.uid, p.uid FROM c a JOIN thread_posts p ON a.mid = p.mid AND a.reply_to IS NULL AND p.uid IS NOT NULL),
m AS (SELECT DISTINCT a.src, a.dst FROM said a JOIN said b ON a.src = b.dst AND a.dst = b.src WHERE a.src <> a.dst),
n AS (SELECT src AS uid, count(*) AS partners FROM m GROUP BY src),
t AS (SELECT x.src AS uid, count(*) AS circles FROM m x JOIN m y ON x.src = y.src AND x.dst < y.dst
      JOIN m z ON z.src = x.dst AND z.dst = y.dst GROUP BY x.src)
SELECT uid, partners, coalesce(circles, 0) AS circles,
       CASE WHEN partners > 1 THEN coalesce(circles, 0) / (partners * (partners - 1) / 2) END AS closeness
FROM n LEFT JOIN t USING (uid)
"""

# DuckDB SQL stating the reply trees: a walk down from the root comments.
COMMENT_THREADS_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT comment_id, mid, reply_to, uid FROM thread_comments),
walk AS (SELECT comment_id AS root_id, comment_id, CAST(0 AS BIGINT) AS depth, uid FROM c WHERE reply_to IS NULL
         UNION ALL
         SELECT w.root_id, c.comment_id, w.depth + 1, c.uid FROM walk w JOIN c ON c.reply_to = w.comment_id)
SELECT r.comment_id, r.mid, count(*) - 1 AS replies, max(w.depth) AS depth,
       CASE WHEN p.uid IS NOT NULL THEN count_if(w.depth > 0 AND w.uid = p.uid) END AS author_replies,
       CASE WHEN p.uid IS NOT NULL AND count(*) > 1
            THEN count_if(w.depth > 0 AND w.uid = p.uid) / (count(*) - 1) END AS author_share
FROM c r JOIN walk w ON w.root_id = r.comment_id LEFT JOIN thread_posts p ON p.mid = r.mid
GROUP BY r.comment_id, r.mid, p.uid
"""

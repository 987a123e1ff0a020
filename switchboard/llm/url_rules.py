"""Allow and block rules for URLs, looked up by short hashes of host and path expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

BROADCAST_RULES = 1_000_000

_AFTER_SCHEME = "CASE WHEN instr(url, '://') > 0 THEN substring(url, instr(url, '://') + 3) ELSE '' END"
_HOST = f"translate(regexp_extract({_AFTER_SCHEME}, '^[^/?#]*', 0), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PATH = f"regexp_extract({_AFTER_SCHEME}, '^[^/?#]*([^?#]*)', 1)"


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """Give every URL the verdict of its longest matching rule.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains, for paths that start with the rule's.  Returns ``(id, host, path,
    rule, verdict)`` per row; ``rule`` is the rule's host and path, null where none
    fits, and the verdict is then ``default``.  Among equally long rules the longer
    host wins, then ``block``.

    Each URL is expanded into its host suffixes, and its path's prefixes of the
    lengths that rules have.  Expressions meet rules on 32 bits of their SHA-256
    digest, and the whole digest confirms a match.  Rules are broadcast up to
    ``BROADCAST_RULES``; more are joined by shuffle.

    A null URL or one without ``://`` has an empty host and path and matches
    nothing.  Repeated rows stay repeated, null ids are kept, rules with a null are
    ignored, other columns too.  Without rules every URL gets the default.
    """
    rules = (rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL")
             .selectExpr("lower(host) AS rule_host", "path AS rule_path", "verdict AS rule_verdict").distinct()
             .withColumn("rule_digest", F.expr("sha2(concat(rule_host, ' ', rule_path), 256)"))
             .withColumn("key", F.expr("substring(rule_digest, 1, 8)")))
    sizes = sorted(row.n for row in rules.selectExpr("length(rule_path) AS n").distinct().collect())
    if rules.count() <= BROADCAST_RULES:
        rules = F.broadcast(rules)
    lengths = f"filter(array({', '.join(map(str, sizes)) or '0'}), n -> n <= length(path))"
    urls = (pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"))
            .selectExpr("id", f"coalesce({_HOST}, '') AS host", f"coalesce({_PATH}, '') AS path"))
    # The first suffix and prefix of each row counts it, so that repeated rows survive the grouping.
    expressions = (urls.withColumn("labels", F.split("host", r"\."))
                   .selectExpr("id", "host", "path", "labels", "explode(sequence(1, size(labels))) AS from_label")
                   .selectExpr("id", "host", "path", "from_label",
                               "array_join(slice(labels, from_label, size(labels)), '.') AS suffix", f"explode(array_union(array(-1), {lengths})) AS n")
                   .withColumn("digest", F.expr("CASE WHEN n >= 0 AND host <> '' THEN sha2(concat(suffix, ' ', substring(path, 1, n)), 256) END"))
                   .withColumn("key", F.expr("substring(digest, 1, 8)")))
    matched = expressions.join(rules, "key", "left").withColumn("fits", F.expr("digest = rule_digest"))
    best = F.expr("max(CASE WHEN fits THEN struct(length(rule_host) + length(rule_path) AS size, length(rule_host) AS host_size, "
                  "rule_verdict = 'block' AS blocks, concat(rule_host, rule_path) AS rule, rule_verdict AS verdict) END)")
    return (matched.groupBy("id", "host", "path").agg(best.alias("best"), F.expr("count_if(n = -1 AND from_label = 1)").alias("copies"))
            .selectExpr("id", "host", "path", "best.rule AS rule", f"coalesce(best.verdict, '{default}') AS verdict", "explode(sequence(1L, copies)) AS copy")
            .drop("copy"))

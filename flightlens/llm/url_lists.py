"""Judge captured URLs by the list entries that were active when they were fetched.

A list's history is a log of entries added and removed. It becomes one validity interval per stay
on the list; each capture is then joined to the entries for its host, the domains above it and the beginnings
of its path that were active at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.frames import free_name

HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
PATH = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]+([^?#]*)"


def host_of(url: Column) -> Column:
    """The lower-cased host of a URL without a trailing dot; null where there is none."""
    return F.nullif(F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit(".")), F.lit(""))


def parent_domains(host: Column) -> Column:
    """The host itself and every domain above it: a.b.c gives a.b.c, b.c and c."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn a log (list, domain, path, changed_at, added) into (list, domain, path, valid_from, valid_until).

    An entry is valid from its addition until its next removal, the end excluded; ``valid_until`` is
    null while it is still listed. Of changes at one instant a removal counts last. Adding a listed
    entry again or removing an absent one changes nothing. A null path covers the whole domain.
    Changes without a list, domain or time are left out.
    """
    entry = Window.partitionBy("list", "domain", "path").orderBy("changed_at", F.col("added").desc())
    log = (changes.where("list is not null and domain is not null and changed_at is not null and added is not null")
           .select("list", F.lower("domain").alias("domain"), F.coalesce("path", F.lit("/")).alias("path"), "changed_at", "added"))
    turns = (log.withColumn("before", F.lag("added", 1, False).over(entry)).where("added != before")
             .withColumn("valid_until", F.lead("changed_at").over(entry)))
    return (turns.where("added").select("list", "domain", "path", F.col("changed_at").alias("valid_from"), "valid_until")
            .where("valid_until is null or valid_until > valid_from"))


def judge_captures(captures: DataFrame, changes: DataFrame, url_col: str = "url", time_col: str = "fetched_at",
                   allow_list: str = "allow") -> DataFrame:
    """All captures with ``matched`` (the lists that covered the URL when it was fetched) and ``blocked``.

    ``blocked`` is true if any list but ``allow_list`` matched and ``allow_list`` did not. An entry
    covers its domain, the hosts below it, and paths that start with its own. A URL without a host
    or a capture without a time matches nothing. Captures are kept row for row.

    Each distinct URL and time is looked up once. An entry is one row throughout: a domain with very
    many listed paths only adds the distinct lengths of those paths to what its captures look up.
    """
    address, fetched, found = (free_name(captures, name) for name in ("address", "fetched", "found"))
    asked = captures.select(F.col(url_col).alias("url"), F.col(time_col).alias("at")).where("at is not null").distinct()
    path = F.regexp_extract("url", PATH, 1)
    hosted = (asked.withColumn("host", host_of(F.col("url"))).where("host is not null")
              .select("url", "at", F.explode(parent_domains(F.col("host"))).alias("domain"),
                      F.when(path == "", "/").otherwise(path).alias("whole")))
    entries = validity_intervals(changes)
    lengths = entries.groupBy("domain").agg(F.collect_set(F.length("path")).alias("lengths"))
    begun = (hosted.join(lengths, "domain").withColumn("length", F.explode("lengths")).where(F.col("length") <= F.length("whole"))
             .select("url", "at", "domain", F.substring("whole", F.lit(1), F.col("length")).alias("path")))
    active = begun.join(entries, ["domain", "path"]).where("at >= valid_from and (valid_until is null or at < valid_until)")
    lists = active.groupBy(F.col("url").alias(address), F.col("at").alias(fetched)).agg(
        F.array_sort(F.collect_set("list")).alias(found))
    same = (F.col(url_col) == F.col(address)) & (F.col(time_col) == F.col(fetched))
    return (captures.join(lists, same, "left")
            .withColumn("matched", F.coalesce(found, F.array().cast("array<string>")))
            .withColumn("blocked", (F.size("matched") > 0) & ~F.array_contains("matched", allow_list))
            .select(*[c for c in captures.columns if c not in ("matched", "blocked")], "matched", "blocked"))


BLOCKED_PAGES_SQL = r"""
with log as (
    select distinct list, lower(domain) as domain, coalesce(path, '/') as path, changed_at, added from changes
    where list is not null and domain is not null and changed_at is not null and added is not null),
turns as (
    select *, lead(changed_at) over entry as valid_until from (
        select *, lag(added, 1, false) over (partition by list, domain, path order by changed_at, added desc) as before
        from log)
    where added != before
    window entry as (partition by list, domain, path order by changed_at, added desc)),
seen as (
    select page_id, fetched_at, rtrim(lower(regexp_extract(url, '//([^/?#:]+)', 1)), '.') as host,
           coalesce(nullif(regexp_extract(url, '//[^/?#]+([^?#]*)', 1), ''), '/') as path
    from captures),
active as (
    select distinct s.page_id, t.list
    from seen s join turns t
      on t.added and s.fetched_at >= t.changed_at and (t.valid_until is null or s.fetched_at < t.valid_until)
     and ends_with('.' || s.host, '.' || t.domain) and starts_with(s.path, t.path))
select c.page_id, coalesce(list_sort(list(a.list) filter (a.list is not null)), []) as matched,
       count(a.list) > 0 and not coalesce(bool_or(a.list = 'allow'), false) as blocked
from captures c left join active a using (page_id) group by c.page_id
"""

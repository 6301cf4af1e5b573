"""URL filtering by host rules and a weighted vocabulary.

A rule for the host decides first. Where none fits, the whole URL is searched for unwanted terms with
one Aho-Corasick automaton: a single strict term blocks the page, soft terms block it only when
several different ones occur. How many it takes depends on their weights: telling terms weigh 2, vague
ones 1, and a page is blocked from 3 on. Terms count only as whole words, so "sussex" holds no "sex",
and percent-escapes are decoded first. The forms of a word, such as its plural, are one term.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.sources import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

STRICT_TERMS = (
    # Pornography: words with hardly any other use, and the best-known names of such sites.
    "porn porns porno pornos pornographic pornography pornstar pornstars", "pornografia pornografie pornographie", "порно",
    "xxx xxxx", "hentai hentais", "camgirl camgirls camboy camboys", "camsex sexcam sexcams", "escort escorts",
    "blowjob blowjobs", "handjob handjobs", "cumshot cumshots", "creampie creampies", "gangbang gangbangs", "bukkake",
    "upskirt upskirts", "bdsm", "nsfw", "x-rated", "sexkontakte",
    "pornhub", "xvideos", "xhamster", "xnxx", "redtube", "youporn", "chaturbate",
    # Medicines that are mostly offered by unsolicited advertising.
    "viagra", "cialis", "levitra", "kamagra", "sildenafil", "tadalafil",
    # Broken software.
    "warez", "keygen keygens", "crackz", "serialz",
)
"""Terms that block a page alone. The forms of a term stand side by side and count as one."""

TELLING_TERMS = (
    # Adult themes: rarely meant otherwise, yet found in medicine, art and names.
    "erotic erotica erotik erotico", "nude nudes desnuda desnudas nackt", "fetish fetishes", "kinky", "horny", "busty",
    "boob boobs", "tits titties", "pussy pussies", "cum cums cumming", "orgy orgies", "orgasm orgasms", "milf milfs",
    "deepthroat", "slut sluts slutty", "whore whores", "hooker hookers", "fuck fucks fucked fucker fuckers fucking",
    "masturbate masturbates masturbated masturbating masturbation", "onlyfans", "stripper strippers striptease stripteases",
    "dildo dildos", "swinger swingers", "sexy", "anal", "секс",
    # Gambling.
    "casino casinos", "bet bets betting apuesta apuestas wetten sportwetten", "gamble gambles gambler gamblers gambling",
    "poker", "slot slots tragamonedas", "roulette", "blackjack", "baccarat", "jackpot jackpots", "sportsbook sportsbooks",
    "bookmaker bookmakers bookie bookies",
    # Medicines sold without prescription, counterfeits and broken software.
    "xanax", "valium", "tramadol", "oxycontin", "phentermine", "modafinil", "steroid steroids", "pill pills",
    "replica replicas", "counterfeit counterfeits", "knockoff knockoffs", "crack cracks cracked", "torrent torrents",
    # Quick money.
    "payday", "forex",
)
"""Soft terms that weigh 2: any two different ones block a page, or one beside a vague term."""

VAGUE_TERMS = (
    "adult adults", "sex sexes sexo sexe", "naked nudity", "hot hottest", "girl girls", "teen teens", "amateur amateurs",
    "webcam webcams cam cams", "dating", "hookup hookups", "singles", "uncensored", "hardcore",
    "bonus bonuses", "spin spins", "odds", "wager wagers wagering", "bingo", "lottery lotteries lotto",
    "cheap cheapest", "discount discounts", "prescription", "pharmacy pharmacies farmacia farmacias", "enlargement",
    "loan loans", "cash", "instant", "guaranteed", "profit profits", "crypto bitcoin", "rolex", "serial serials", "nulled",
    "download downloads", "backlink backlinks", "clickbait",
)
"""Soft terms that weigh 1, being common in harmless pages too: it takes three different ones to block a page."""

BLOCKED_FROM = 3

WEIGHTS = dict.fromkeys(VAGUE_TERMS, 1) | dict.fromkeys(TELLING_TERMS, 2) | dict.fromkeys(STRICT_TERMS, BLOCKED_FROM)

_ESCAPED_PERCENT = re.compile("%(?:25)+")


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, where the URL's path starts with the rule's."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


PAGE_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?`, `#` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Text and verdict of the longest rule that fits; null if none does."""
    fitting = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path),
            F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: (-len(rule.text), rule.text))
    ]
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,verdict:string>")


def vocabulary_weight(url: Column, weights: dict[str, int] = WEIGHTS) -> Column:
    """Summed weight of the different terms in a URL; a key of `weights` holds a term's forms, space-separated."""

    @F.pandas_udf("int")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for term in weights:
            for form in term.split():
                automaton.add_word(form, (len(form), term))
        automaton.make_automaton()

        def weight(url: str | None) -> int:
            text = unquote(_ESCAPED_PERCENT.sub("%", url or "")).lower()
            found = set()
            for end, (size, term) in automaton.iter(text) if weights else ():
                before, after = text[end - size : end - size + 1], text[end + 1 : end + 2]
                if not (end >= size and before.isalnum()) and not after.isalnum():
                    found.add(term)
            return sum(weights[term] for term in found)

        for urls in batches:
            yield pd.Series([weight(url) for url in urls], dtype="int32")

    return weigh(url)


def with_url_verdict(pages: DataFrame, rules: tuple[Rule, ...], weights: dict[str, int] = WEIGHTS) -> DataFrame:
    """Add host, path, the deciding rule (null if the vocabulary decides) and the verdict for each url.

    A null or empty url has no host and no terms, and is allowed.
    """
    decided = (
        pages.withColumn("host", url_host(F.col("url")))
        .withColumn("path", url_path(F.col("url")))
        .withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
        .withColumn("_weight", vocabulary_weight(F.col("url"), weights))
    )
    by_terms = F.when(F.col("_weight") >= BLOCKED_FROM, "block").otherwise("allow")
    return (
        decided.withColumn("rule", F.col("_rule.rule"))
        .withColumn("verdict", F.coalesce(F.col("_rule.verdict"), by_terms))
        .drop("_rule", "_weight")
    )


def page_verdicts_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Judge the url of every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return with_url_verdict(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")

"""Allow or block URLs by rules, and by a classifier where no rule fits.

The classifier is a logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled URLs.  Everything runs on DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoscope.session import new_work_dir

# Rules are a host, which stands for its subdomains too, and the start of a path.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

# Addresses made up for training: gambling, adult sites, dubious medicine and money, stolen goods,
# advertising machinery, fraud and link trade on one side, sites of everyday use on the other.
BLOCKED_URLS = """
https://www.royal-poker-room.test/signup       http://jackpot-slots-online.test/play
https://vegas-roulette.test/bonus-code         https://casino-blackjack-live.test/register
http://betting-tips-vip.test/football          https://sportsbook-odds.test/live-betting
https://lucky-bingo-casino.test/welcome-bonus  https://www.gamble-now.test/free-spins
http://hot-singles-tonight.test/chat           https://porn-tube-videos.test/watch
https://escort-girls-city.test/gallery         http://nude-webcam-girls.test/live
https://www.sexdating-adults.test/join         http://xxx-erotic-movies.test/free
https://viagra-without-prescription.test/order http://online-pharmacy-discount.test/tablets
https://www.buy-cialis-generic.test/cart       https://weight-loss-miracle-pill.test/offer
http://steroids-shop.test/checkout             https://fast-payday-loans.test/apply-now
https://instant-cash-credit.test/no-check      http://double-your-bitcoin.test/invest
https://www.forex-secret-profit.test/signals   https://make-money-home.test/get-rich
http://warez-keygen-download.test/crack        https://full-movie-torrents.test/download-free
https://serial-key-generator.test/cracked      http://pirated-software.test/iso
https://replica-handbags-outlet.test/luxury    http://fake-rolex-sale.test/discount
https://banner-adserver.test/popunder          http://pixel-tracker.test/collect
https://click-redirect-ads.test/campaign       https://www.popup-advertising.test/impression
http://secure-account-verify.test/login-update https://bank-login-confirm.test/password
https://you-are-the-winner.test/claim-prize    http://free-gift-card-survey.test/claim
https://buy-backlinks-cheap.test/packages      http://seo-link-exchange.test/directory
https://article-spinner-spam.test/bulk         https://buy-followers-likes.test/instagram
"""
ALLOWED_URLS = """
https://www.morning-herald.test/politics       http://daily-courier.test/sport/football
https://www.public-library.test/catalogue      https://city-museum.test/exhibitions/modern-art
https://www.state-university.test/admissions   http://physics-department.test/lectures/optics
https://town-council.test/waste-collection     https://www.health-ministry.test/vaccination
http://weather-forecast.test/coast             https://train-timetable.test/stations
https://www.kitchen-recipes.test/bread         https://home-baking.test/apple-cake
http://gardening-club.test/roses               https://mountain-hiking.test/trails/lake
https://www.travel-diary.test/japan            http://birdwatching.test/species/heron
https://python-tutorial.test/functions         https://docs.database-project.test/install
http://open-source-forum.test/questions        https://www.code-review.test/articles/testing
https://astronomy-news.test/comet              https://www.history-archive.test/documents
http://chess-club.test/openings                https://www.music-school.test/piano
https://local-theatre.test/tickets             http://film-festival.test/programme
https://furniture-store.test/tables            https://www.bookshop.test/novels
http://bicycle-repair.test/brakes              https://www.animal-shelter.test/adopt
https://childrens-hospital.test/visit          http://dentist-practice.test/contact
https://www.law-review.test/essays             https://economics-journal.test/inflation
http://language-course.test/spanish/grammar    https://www.dictionary.test/words
https://village-school.test/calendar           https://www.fire-brigade.test/safety
http://photography-blog.test/portraits         https://knitting-patterns.test/scarf
https://www.philosophy-papers.test/ethics      http://maps-and-atlases.test/rivers
https://national-park.test/camping             https://www.football-league.test/table
"""


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both are empty without ``://`` and for NULL."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or NULL."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, _, start = rule.partition("/")
        fits.append(F.when(F.endswith(F.concat(F.lit("."), host), F.lit(f".{domain}")) & F.startswith(path, F.lit(f"/{start}")), F.lit(rule)))
    return F.coalesce(*fits)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: ``(url, label)``, 1 for unwanted addresses."""
    rows = [(u, 1.0) for u in BLOCKED_URLS.split()] + [(u, 0.0) for u in ALLOWED_URLS.split()]
    return spark.sql("SELECT split(row, ' ')[0] AS url, double(split(row, ' ')[1]) AS label FROM (SELECT explode(split(:rows, '\n')) AS row)",
                     args={"rows": "\n".join(f"{u} {y}" for u, y in rows)})


def _ngrams(text: Column, width: int, name: str) -> Column:
    starts = F.when(F.length(text) >= width, F.sequence(F.lit(1), F.length(text) - (width - 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.concat(F.lit(name), F.substring(text, i, F.lit(width))))


def _with_features(urls: DataFrame, host: Column, path: Column) -> DataFrame:
    """Add ``features``: hashed runs of three to five characters, host and path apart.

    The top-level domain is left out, as are digits, which only number pages.
    """
    grams = []
    for name, text in (("h", F.concat(F.lit("."), F.regexp_replace(host, r"\.?[^.]*$", ""), F.lit("."))), ("p", F.regexp_replace(path, "[0-9]+", "0"))):
        for width in (3, 4, 5):
            grams.append(_ngrams(text, width, name))
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=1 << 14, binary=True)
    return hashed.transform(urls.withColumn("grams", F.concat(*grams))).drop("grams")


def train_url_model(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the classifier to ``(url, label)``; a few dozen rows of each kind are enough.

    The model is saved and loaded: its training summary holds the session, which may not reach the tasks.
    """
    path = f"{new_work_dir(labelled.sparkSession, 'url_model')}/model"
    LogisticRegression(regParam=0.01, maxIter=50).fit(_with_features(labelled, *url_parts(F.col("url"))).select("features", "label")).save(path)
    return LogisticRegressionModel.load(path)


def judge_urls(pages: DataFrame, rules: dict[str, str] = URL_RULES, labelled: DataFrame | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict, score)`` for every page.

    ``verdict`` is that of the longest fitting rule, else ``block`` where the classifier's
    ``score`` is over one half.  A NULL URL or one without ``://`` has no host and is allowed.
    """
    model = train_url_model(labelled if labelled is not None else labelled_urls(pages.sparkSession))
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    scored = model.transform(_with_features(parts, F.col("host"), F.col("path")))
    by_rule = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()])
    score = vector_to_array("probability")[1]
    return scored.select("page_id", "host", "path", "rule",
                         F.coalesce(by_rule, F.when((score > 0.5) & (F.col("host") != ""), "block").otherwise("allow")).alias("verdict"), score.alias("score"))

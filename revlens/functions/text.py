"""Text normalisation and term extraction as JVM-side Column expressions.

Every review text goes through the same steps before training, scoring and term
mining: lower-case, drop URLs, keep only ASCII letters and digits, drop English
stop words except negations, then cut into unigrams and bigrams. All of it is
built from Spark's built-in string and higher-order array functions, so it runs
inside whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 318-word English stop list used by common TF-IDF vectorizers, in
# alphabetical order.
ENGLISH_STOP_WORDS = tuple("""
a about above across after afterwards again against all almost alone along already also although
always am among amongst amoungst amount an and another any anyhow anyone anything anyway anywhere
are around as at back be became because become becomes becoming been before beforehand behind being
below beside besides between beyond bill both bottom but by call can cannot cant co con could
couldnt cry de describe detail do done down due during each eg eight either eleven else elsewhere
empty enough etc even ever every everyone everything everywhere except few fifteen fifty fill find
fire first five for former formerly forty found four from front full further get give go had has
hasnt have he hence her here hereafter hereby herein hereupon hers herself him himself his how
however hundred i ie if in inc indeed interest into is it its itself keep last latter latterly
least less ltd made many may me meanwhile might mill mine more moreover most mostly move much must
my myself name namely neither never nevertheless next nine no nobody none noone nor not nothing now
nowhere of off often on once one only onto or other others otherwise our ours ourselves out over
own part per perhaps please put rather re same see seem seemed seeming seems serious several she
should show side since sincere six sixty so some somehow someone something sometime sometimes
somewhere still such system take ten than that the their them themselves then thence there
thereafter thereby therefore therein thereupon these they thick thin third this those though three
through throughout thru thus to together too top toward towards twelve twenty two un under until up
upon us very via was we well were what whatever when whence whenever where whereafter whereas
whereby wherein whereupon wherever whether which while whither who whoever whole whom whose why
will with within without would yet you your yours yourself yourselves
""".split())

# Negations carry sentiment, so they stay in the text.
NEGATION_WORDS = ("no", "not", "nor", "never", "none", "neither", "cannot")

STOP_WORDS = tuple(w for w in ENGLISH_STOP_WORDS if w not in NEGATION_WORDS)

# Unicode white space, listed explicitly so the class means the same in every
# regex engine: tab to carriage return, the separators U+001C..U+001F, space,
# next line, no-break space, ogham space, U+2000..U+200A, line and paragraph
# separators, narrow no-break space, medium math space and ideographic space.
WHITE_SPACE_CLASS = (r"\t\n\x{0b}\x{0c}\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                     r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}")
# A URL starts with http://, https:// or www. and runs to the next white space.
URL_PATTERN = rf"(?:https?://|www\.)[^{WHITE_SPACE_CLASS}]+"
NON_ALNUM_RUN = r"[^a-z0-9]+"
BLANK_PATTERN = rf"^[{WHITE_SPACE_CLASS}]*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Lower-case, replace URLs by a space, keep runs of a-z0-9 separated by single spaces.

    Null gives ''. 'Café' gives 'caf' because accented letters break words.
    """
    lowered = F.lower(F.coalesce(_col(c), F.lit("")))
    no_urls = F.regexp_replace(lowered, URL_PATTERN, " ")
    return F.trim(F.regexp_replace(no_urls, NON_ALNUM_RUN, " "))


def combine_text(title, body) -> Column:
    """Title and body joined by one space (nulls read as ''), then cleaned."""
    joined = F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "), F.coalesce(_col(body), F.lit("")))
    return clean_text(joined)


def remove_stop_words(cleaned: Column) -> Column:
    """Drop stop words from a cleaned text, keeping order and repeats."""
    tokens = F.split(cleaned, " ")
    kept = F.filter(tokens, lambda w: (w != "") & ~w.isin(*STOP_WORDS))
    return F.array_join(kept, " ")


def model_text(title, body) -> Column:
    """The normalised text shared by training, scoring and term mining."""
    return remove_stop_words(combine_text(title, body))


def term_tokens(text: Column) -> Column:
    """Tokens of two or more characters of a model text (one-letter tokens are dropped)."""
    return F.filter(F.split(text, " "), lambda w: F.length(w) >= 2)


def ngram_terms(tokens: Column) -> Column:
    """Unigrams followed by bigrams of consecutive tokens.

    Bigrams are formed after stop-word and short-token removal, so they can span
    removed words. `tokens` should be a column reference (not a long expression)
    so the text is not re-evaluated once per array element.
    """
    pairs = F.greatest(F.size(tokens) - 1, F.lit(0))
    bigrams = F.zip_with(F.slice(tokens, 1, pairs), F.slice(tokens, 2, pairs),
                         lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(tokens, bigrams)


def counted_terms(docs: DataFrame, terms: str = "terms") -> DataFrame:
    """Add `counts`, an array of (term, occurrences), for the term array of each row.

    Equal terms are neighbours in the sorted array, so each starts where it differs from the
    one before. Nothing leaves the row; the steps are columns so that each is evaluated once.
    """
    sorted_terms = F.col("_sorted")
    starts = F.array_compact(F.transform(
        sorted_terms, lambda t, i: F.when((i == 0) | (t != F.get(sorted_terms, i - 1)), i)))
    counts = F.zip_with("_starts", F.slice("_starts", 2, F.size("_starts")), lambda start, following: F.struct(
        F.get(sorted_terms, start).alias("term"),
        (F.coalesce(following, F.size(sorted_terms)) - start).cast("long").alias("occurrences")))
    return (docs.withColumn("_sorted", F.sort_array(terms)).withColumn("_starts", starts)
            .withColumn("counts", counts).drop("_sorted", "_starts"))


def is_blank(c) -> Column:
    """True for null, empty or white-space-only text (any Unicode white space)."""
    col = _col(c)
    return col.isNull() | col.rlike(BLANK_PATTERN)


def model_text_sql(title_sql: str, body_sql: str) -> str:
    """The model-text rule as a DuckDB expression, for reference SQL in tests."""
    stop = ", ".join(f"'{w}'" for w in STOP_WORDS)
    joined = f"lower(coalesce({title_sql}, '') || ' ' || coalesce({body_sql}, ''))"
    no_urls = f"regexp_replace({joined}, '{URL_PATTERN}', ' ', 'g')"
    cleaned = f"trim(regexp_replace({no_urls}, '{NON_ALNUM_RUN}', ' ', 'g'))"
    return (f"array_to_string(list_filter(string_split({cleaned}, ' '), "
            f"lambda w: w <> '' AND NOT list_contains([{stop}], w)), ' ')")


def terms_sql(text_sql: str) -> str:
    """Unigrams then bigrams of a model text as a DuckDB list expression."""
    tokens = f"list_filter(string_split({text_sql}, ' '), lambda w: length(w) >= 2)"
    return (f"(SELECT toks || list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1]) "
            f"FROM (SELECT {tokens} AS toks))")

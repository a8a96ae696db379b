"""Personal data in texts, found by labelers whose reliabilities are estimated without labelled data.

Four patterns find e-mail addresses, IP addresses, payment card numbers and phone numbers; what passes their number
checks is always reported. Looser patterns propose more spans: addresses written with ``(at)`` and local phone
numbers. For every proposal, and for the sure spans of the same kinds, labelers vote yes, no or nothing: on
the form of the match, on lists of cue words before it, and on what surrounds it. Expectation-maximisation then
estimates how reliable each labeler is and how likely each pattern of votes is personal data. These
likelihoods train a logistic classifier over the votes, which decides on the proposals. It is compiled to a column expression.

Only vote patterns and their counts reach the Spark driver: three values for each of six labelers, for two kinds.

Defined results: a null or empty text has no spans. Positions count characters (code points) from 0, ends exclusive. A
proposal that overlaps a sure span is dropped.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelist.plans.tables_io import materialize

KINDS = ("email", "ip", "card", "phone")

# Possessive forms of the plain patterns, so that no text makes the matcher go back and forth. A match starts
# where a run of allowed characters starts, or where the last match ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
WRITTEN_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++"
LOCAL_PHONE = r"(?<![0-9+(.-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-][0-9]{2,5}){2,4}(?![0-9])"

BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
CUES = {
    "email": "mail|e-mail|email|write|contact|kontakt|contacto|correo|courriel|schreiben|reach",
    "phone": "tel|phone|telephone|telefon|téléphone|teléfono|call|fax|mobile|mobil|handy|portable|móvil|whatsapp|sms",
}
COUNTER_CUES = "no|nr|id|invoice|order|isbn|issn|version|page|seite|art|code|ref|total|token|year"
DOMAINS = "com|org|net|edu|gov|io|info|de|fr|es|uk|eu|ch|at|it|nl|us|ca|mx|ar|br|jp|cn|in|au"
VOTES = 6
BLOCK = 64
SPAN = "struct<start:int,end:int,value:string,before:string>"
FOUND = "array<struct<start:int,kind:int,end:int,sure:boolean,votes:array<int>>>"


def _matches(text: str, pattern: str, needs: str) -> Column:
    """Leftmost matches that do not overlap, with their places and the 24 characters before each.

    The texts between the matches give the places. ``needs``: a condition without which there is no match. Places are added up
    in blocks, because each step of an aggregation copies the list that it extends; so a text with very many matches takes
    time in proportion to them.
    """
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    end = "acc.at + length(x.gap) + length(x.hit)"
    return F.expr(f"""
        transform(array(if({needs}, regexp_extract_all({text}, '{quoted}', 0), cast(array() as array<string>))), hits ->
          if(size(hits) = 0, cast(array() as array<{SPAN}>),
            transform(array(zip_with(hits, slice(split({text}, '{quoted}', -1), 1, size(hits)), (hit, gap) -> named_struct('hit', hit, 'gap', gap))), found ->
              flatten(transform(
                aggregate(
                  transform(sequence(1, size(found), {BLOCK}), i -> slice(found, i, {BLOCK})),
                  named_struct('at', 0, 'out', cast(array() as array<struct<at:int,found:array<struct<hit:string,gap:string>>>>)),
                  (acc, block) -> named_struct(
                    'at', acc.at + aggregate(block, 0, (n, x) -> n + length(x.gap) + length(x.hit)),
                    'out', concat(acc.out, array(named_struct('at', acc.at, 'found', block)))),
                  acc -> acc.out),
                block -> aggregate(
                  block.found,
                  named_struct('at', block.at, 'out', cast(array() as array<{SPAN}>)),
                  (acc, x) -> named_struct('at', {end}, 'out', concat(acc.out, array(named_struct(
                    'start', acc.at + length(x.gap), 'end', {end}, 'value', x.hit, 'before', lower(right(x.gap, 24)))))),
                  acc -> acc.out))))[0]))[0]""")


def _digits(span: Column) -> Column:
    return F.regexp_replace(span["value"], "[^0-9]", "")


def _cue(before: Column, words: str) -> Column:
    return before.rlike(rf"(?:^|[^\p{{L}}])(?:{words})[^\p{{L}}0-9]*$")


def _votes(kind: str, span: Column, strict: bool) -> Column:
    """Votes (1 yes, -1 no, 0 nothing) of the six labelers on one match."""
    vote = lambda yes, no=None: F.when(yes, 1).when(F.lit(False) if no is None else no, -1).otherwise(0)
    value, before = span["value"], span["before"]
    if kind == "email":
        form = vote(value.rlike(rf"(?i)(?:\.|dot[)\]] ?)(?:{DOMAINS})$"), value.rlike(r"[0-9]$"))
        size = vote(F.length(value).between(8, 60), F.length(value) > 120)
    else:
        n = F.length(_digits(span))
        form = vote(n.between(9, 12), ~n.between(7, 15))
        size = vote(value.rlike(r"^[+(0]"), value.rlike(r"^(?:[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{2,4}|(?:19|20)[0-9]{2}[ ./-])"))
    even = vote(F.lit(False), value.rlike(r"^[0-9]+(?: [0-9]+)+$"))
    return F.array(F.lit(int(strict)), form, size, vote(_cue(before, CUES[kind])), vote(F.lit(False), _cue(before, COUNTER_CUES)), even).cast("array<int>")


def _spans(text: str, kind: str) -> Column:
    """Spans of ``kind`` that pass their checks, without votes for kinds that have no proposals."""
    pattern, needs, holds = {
        "email": (EMAIL, f"contains({text}, '@')", lambda s: F.lit(True)),
        "ip": (IP, f"contains({text}, '.')", lambda s: s["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        "card": (CARD, "true", lambda s: F.length(_digits(s)).between(12, 19) & F.call_function("luhn_check", _digits(s))),
        "phone": (PHONE, f"contains({text}, '+')", lambda s: F.length(_digits(s)).between(9, 15)),
    }[kind]
    votes = (lambda s: _votes(kind, s, True)) if kind in CUES else (lambda s: F.array().cast("array<int>"))
    return _as_found(F.filter(_matches(text, pattern, needs), holds), kind, True, votes)


def _as_found(spans: Column, kind: str, sure: bool, votes) -> Column:
    made = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end"), F.lit(sure).alias("sure"), votes(s).alias("votes")))
    return made.cast(FOUND)


def candidate_spans(docs: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """Add ``into``: sure spans and proposals of each text, with the votes on them."""
    whole = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    found = whole.withColumn("_sure", F.concat(*[_spans("_text", k) for k in KINDS]))
    written = _as_found(_matches("_text", WRITTEN_EMAIL, "contains(_text, 'at)') OR contains(_text, 'at]')"), "email", False, lambda s: _votes("email", s, False))
    local = _as_found(_matches("_text", LOCAL_PHONE, "true"), "phone", False, lambda s: _votes("phone", s, False))
    clear = lambda s: ~F.exists("_sure", lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"]))
    return found.withColumn(into, F.array_sort(F.concat("_sure", F.filter(F.concat(written, local), clear)))).drop("_text", "_sure")


def estimate_reliabilities(patterns: dict[tuple[int, ...], float], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """How likely each pattern of votes is personal data, by expectation-maximisation.

    Each labeler votes by chances of its own for personal data and for other text, independently of the others. At the
    start, more yes than no votes mean yes.
    """
    belief = {p: 0.9 if sum(p) > 0 else 0.5 if sum(p) == 0 else 0.1 for p in patterns}
    for _ in range(rounds):
        chance, prior = {}, {}
        for truth in (True, False):
            weight = {p: n * (belief[p] if truth else 1 - belief[p]) for p, n in patterns.items()}
            total = sum(weight.values())
            prior[truth] = (total + 1) / (sum(patterns.values()) + 2)
            for i in range(VOTES):
                for v in (-1, 0, 1):
                    chance[truth, i, v] = (sum(w for p, w in weight.items() if p[i] == v) + 0.5) / (total + 1.5)
        for p in patterns:
            odds = log(prior[True] / prior[False]) + sum(log(chance[True, i, v] / chance[False, i, v]) for i, v in enumerate(p))
            belief[p] = 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
    return belief


def fit_span_classifier(patterns: dict[tuple[int, ...], float], rounds: int = 400) -> list[float]:
    """Logistic weights over the votes (bias first), trained on the estimated likelihoods; a labeler's word is never turned around."""
    belief, total = estimate_reliabilities(patterns), sum(patterns.values()) or 1
    weights = [0.0] + [1.0] * VOTES
    for _ in range(rounds):
        slope = [0.01 * w for w in weights]
        for p, n in patterns.items():
            error = 1 / (1 + exp(-(weights[0] + sum(w * v for w, v in zip(weights[1:], p))))) - belief[p]
            for i, v in enumerate((1, *p)):
                slope[i] += n / total * error * v
        weights = [w - 0.5 * s for w, s in zip(weights, slope)]
        weights[1:] = [max(0.0, w) for w in weights[1:]]
    return weights


def vote_patterns(candidates: DataFrame, spans: str = "spans") -> dict[str, dict[tuple[int, ...], float]]:
    """Counts of the vote patterns, for each kind that has proposals."""
    votes = candidates.select(F.explode(spans).alias("s")).where(F.size("s.votes") > 0).groupBy("s.kind", "s.votes").agg(F.count(F.lit(1)).alias("n"))
    out: dict[str, dict[tuple[int, ...], float]] = {k: {} for k in CUES}
    for r in votes.collect():
        out[KINDS[r["kind"]]][tuple(r["votes"])] = r["n"]
    return out


def accepted(weights: dict[str, list[float]], spans: str = "spans", least: float = 0.5) -> Column:
    """The sure spans, and the proposals that the classifier gives a likelihood of ``least`` or more."""

    def likely(s: Column) -> Column:
        score = F.lit(0.0)
        for kind, (bias, *w) in weights.items():
            total = F.lit(bias)
            for i, x in enumerate(w):
                total = total + s["votes"][i] * F.lit(x)
            score = F.when(s["kind"] == KINDS.index(kind), 1 / (1 + F.exp(-total))).otherwise(score)
        return score >= least

    return F.filter(spans, lambda s: s["sure"] | likely(s))


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """``key`` and ``spans`` (start, kind as a place in ``KINDS``, end, sure, votes), in order, for every row."""
    found = materialize(docs.sparkSession, candidate_spans(docs.select(F.col(key).alias(key), F.col(text).alias("_source")), "_source").select(key, "spans"), "pii-candidates")
    weights = {k: fit_span_classifier(p) for k, p in vote_patterns(found).items()}
    return found.withColumn("spans", accepted(weights, least=least))


def redact(docs: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets; all other columns and null texts stay."""
    spans = "_spans"
    while spans in docs.columns:
        spans += "_"
    found = materialize(docs.sparkSession, candidate_spans(docs, text, spans), "pii-candidates")
    weights = {k: fit_span_classifier(p) for k, p in vote_patterns(found, spans).items()}
    names = ", ".join(f"'[{k.upper()}]'" for k in KINDS)
    cut = F.expr(f"""
        aggregate({spans}, named_struct('at', 0, 'out', cast(array() as array<string>)),
          (acc, s) -> if(s.start < acc.at, named_struct('at', greatest(acc.at, s.end), 'out', acc.out),
            named_struct('at', s.end, 'out', concat(acc.out, array(substring(`{text}`, acc.at + 1, s.start - acc.at), array({names})[s.kind])))),
          acc -> concat(array_join(acc.out, ''), substring(`{text}`, acc.at + 1)))""")
    return found.withColumn(spans, accepted(weights, spans, least)).withColumn(text, F.when(F.size(spans) > 0, cut).otherwise(F.col(text))).select(*docs.columns)

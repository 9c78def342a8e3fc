"""Finding licence notices through a positional index of their rarest words.

The corpus says which words of each template are rare. Only those are indexed, with their positions.
Every one that a text holds votes for the place at which its template would start, and where two
votes agree, the words around that place are checked for the template's key phrases.

Only built-in functions run. The index is as small as the templates, so it is a literal and the
scan itself needs no shuffle.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.columns import ascii_lower, constant, let, or_empty
from shopledger.llm.license_templates import LICENSE_NAMES, TEMPLATES, Template

# A word is a run of digits, lower-case ASCII letters and characters beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# How far a key phrase may lie outside its template's span, as a share of the template's words.
_SLACK_RATIO = 0.25

_POSTINGS_SCHEMA = "map<string, array<struct<template: int, position: int>>>"
_TEMPLATES_SCHEMA = """array<struct<
    label: string, length: int, slack: int, required: array<string>, excluded: array<string>,
    weights: array<struct<word: string, weight: double>>
>>"""


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    names: Mapping[str, str] = LICENSE_NAMES,
    rare_words: int = 4,
) -> DataFrame:
    """For each row (doc_id, text): doc_id, n_words, mentions and notices. Words count from 0.

    ``mentions`` has the label and start of every place at which one of ``names`` stands.
    ``notices`` has the label, first_word, last_word and score of every verified template; the
    score is the share of its words that were found, weighted by inverse document frequency (IDF).

    A template is indexed by its ``rare_words`` words of highest IDF, ties going to the earlier,
    and by the two highest of its first key phrase, so no text with that phrase is missed. Null and
    empty texts have no words. Every row is scanned whole and answered, repeated rows and null ids
    too, and other columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    words = F.regexp_extract_all(ascii_lower(or_empty("text")), F.lit(WORD_PATTERN), 0)
    vocabulary = sorted(
        {word for template in templates for word in _words(template.text)}
    )
    idf = _compute_idf(texts, words, vocabulary)
    postings = _build_postings(templates, idf, rare_words)
    phrases = [{"words": _words(name), "label": label} for name, label in names.items()]
    wanted = sorted({*postings, *(phrase["words"][0] for phrase in phrases)})
    described = constant(
        [_build_template_metadata(template, idf) for template in templates],
        _TEMPLATES_SCHEMA,
    )

    def scan(words: Column) -> Column:
        hits = F.array_compact(
            F.transform(words, lambda word, at: F.when(word.isin(wanted), at))
        )
        return let(
            hits,
            lambda hits: F.struct(
                F.size(words).cast("long").alias("n_words"),
                _find_mentions(words, hits, phrases).alias("mentions"),
                _match_notices(
                    words, _find_alignments(words, hits, postings), described
                ).alias("notices"),
            ),
        )

    return texts.select("doc_id", F.inline(F.transform(F.array(words), scan)))


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _compute_idf(texts: DataFrame, words: Column, vocabulary: list[str]) -> dict:
    """The IDF of each template word over all texts. The empty word counts the texts."""
    held = F.array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))
    holders = texts.select(F.explode(F.array_append(held, "")).alias("word")).groupBy(
        "word"
    )
    counts = defaultdict(int, holders.count().collect())
    return {
        word: 1 + math.log((counts[""] + 1) / (counts[word] + 1)) for word in vocabulary
    }


def _build_postings(
    templates: Sequence[Template], idf: Mapping[str, float], rare_words: int
) -> dict:
    postings = defaultdict(list)
    for number, template in enumerate(templates):
        words, key = _words(template.text), _words(template.key_phrases[0])
        starts = [at for at in range(len(words)) if words[at : at + len(key)] == key]
        if len(key) < 2 or not starts:
            raise ValueError(
                f"{template.label}: the first key phrase needs two words of the text"
            )
        by_rarity = sorted(range(len(words)), key=lambda at: -idf[words[at]])
        in_key = [at for at in by_rarity if 0 <= at - starts[0] < len(key)]
        for position in sorted({*by_rarity[:rare_words], *in_key[:2]}):
            postings[words[position]].append({"template": number, "position": position})
    return postings


def _build_template_metadata(template: Template, idf: Mapping[str, float]) -> dict:
    words = _words(template.text)
    distinct = sorted(set(words))
    total = sum(idf[word] for word in distinct)
    return {
        "label": template.label,
        "length": len(words),
        "slack": math.ceil(_SLACK_RATIO * len(words)),
        "required": [
            f" {' '.join(_words(phrase))} " for phrase in template.key_phrases
        ],
        "excluded": [
            f" {' '.join(_words(phrase))} " for phrase in template.excluded_phrases
        ],
        "weights": [{"word": word, "weight": idf[word] / total} for word in distinct],
    }


def _find_mentions(words: Column, hits: Column, phrases: list[dict]) -> Column:
    known = constant(phrases, "array<struct<words: array<string>, label: string>>")

    def starting_at(at: Column) -> Column:
        found = F.filter(
            known, lambda x: F.slice(words, at + 1, F.size(x["words"])) == x["words"]
        )
        start = at.cast("long").alias("start")
        return F.transform(found, lambda x: F.struct(x["label"].alias("label"), start))

    return F.flatten(F.transform(hits, starting_at))


def _find_alignments(words: Column, hits: Column, postings: dict) -> Column:
    """Each (template, start) on which at least two indexed words agree, once."""
    index = constant(postings, _POSTINGS_SCHEMA)

    def votes_of(at: Column) -> Column:
        def vote(posting: Column) -> Column:
            start = at - posting["position"]
            return F.struct(posting["template"].alias("template"), start.alias("start"))

        return F.transform(F.try_element_at(index, words[at]), vote)

    def seconded(votes: Column) -> Column:
        def is_second(vote: Column, at: Column) -> Column:
            return (vote == F.get(votes, at - 1)) & ~vote.eqNullSafe(
                F.get(votes, at - 2)
            )

        return F.filter(votes, is_second)

    return let(
        F.sort_array(F.flatten(F.array_compact(F.transform(hits, votes_of)))), seconded
    )


def _match_notices(words: Column, alignments: Column, templates: Column) -> Column:
    def verify(template: Column, start: Column) -> Column:
        end = start + template["length"]
        first = F.greatest(start - template["slack"], F.lit(0))
        nearby = F.slice(words, first + 1, end + template["slack"] - first)

        def judge(passage: Column) -> Column:
            found = F.filter(
                template["weights"],
                lambda x: passage.contains(F.concat(F.lit(" "), x["word"], F.lit(" "))),
            )
            score = F.aggregate(found, F.lit(0.0), lambda total, x: total + x["weight"])
            notice = F.struct(
                template["label"].alias("label"),
                F.greatest(start, F.lit(0)).cast("long").alias("first_word"),
                (F.least(end, F.size(words)) - 1).cast("long").alias("last_word"),
                F.round(score, 9).alias("score"),
            )
            is_complete = F.forall(
                template["required"], lambda phrase: passage.contains(phrase)
            )
            is_other = F.exists(
                template["excluded"], lambda phrase: passage.contains(phrase)
            )
            return F.when(is_complete & ~is_other, notice)

        return let(F.concat(F.lit(" "), F.array_join(nearby, " "), F.lit(" ")), judge)

    def notice_at(place: Column) -> Column:
        return let(
            templates[place["template"]],
            lambda template: verify(template, place["start"]),
        )

    return let(F.array_compact(F.transform(alignments, notice_at)), _drop_overlaps)


def _drop_overlaps(notices: Column) -> Column:
    """One notice may fit its template at neighbouring starts. The last of them is kept."""

    def is_last(notice: Column, at: Column) -> Column:
        following = F.get(notices, at + 1)
        is_other = ~notice["label"].eqNullSafe(following["label"])
        return is_other | (notice["last_word"] < following["first_word"])

    return F.filter(notices, is_last)

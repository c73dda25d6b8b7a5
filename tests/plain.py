"""Row-by-row Python reference implementations of message, file and comment processing, used to verify the Spark jobs."""

import csv
import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from functools import cache

import regex

from tests.support import read_rows

FIELDS = ("username", "feedback_date", "campaign_id", "comment")
EVENT_FIELDS = (*FIELDS, "feedback_id", "ingested_at")
ASCII_WHITESPACE = " \t\n\r\x0b\x0c"
INVALID_JSON = object()


def group_by(rows: Iterable[dict], key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def parse_strict_json(text: str | None):
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return INVALID_JSON


def as_text(value) -> str | None:
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"))
    )


def parse_lenient_date(text: str | None) -> date | None:
    match = re.fullmatch(
        r"(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?",
        (text or "").strip(ASCII_WHITESPACE),
        re.S | re.A,
    )
    try:
        return date(*(int(part or 1) for part in match.groups())) if match else None
    except ValueError:
        return None


def strict_date(text: str | None) -> date | None:
    return (
        parse_lenient_date(text)
        if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
        else None
    )


def number(text: str | None) -> Decimal | None:
    trimmed = (text or "").strip(ASCII_WHITESPACE)
    return (
        Decimal(trimmed)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", trimmed, re.A)
        else None
    )


def parse_money(text: str | None) -> Decimal | None:
    amount = number(text)
    if amount is None or amount.copy_abs() >= Decimal("99999999.995"):
        return None
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


def to_stored_sales(raw_rows: Iterable[dict]) -> list[dict]:
    max_lengths = {"username": 255, "country": 100, "product": 255}
    return [
        {
            "line_id": row["line_id"],
            **{name: row[name] or None for name in max_lengths},
            "sale_date": strict_date(row["sale_date"]),
            "quantity": int(number(row["quantity"])),
            "unit_price": parse_money(row["unit_price"]),
            "total_amount": parse_money(row["total_amount"]),
        }
        for row in raw_rows
        if 0 < (number(row["quantity"]) or 0) <= 2147483647
        and all(
            len(row[name] or "") <= max_length
            for name, max_length in max_lengths.items()
        )
    ]


def parse_csv_rows(body: str) -> list[list[str]]:
    lines = [
        line
        for line in re.split(r"\r?\n", body.removeprefix("\ufeff"))
        if line.strip(" ")
    ]
    return [
        next(csv.reader([line])) if '"' in line else line.split(",") for line in lines
    ]


def bucket(folder: str, name: str) -> list[dict]:
    return [file for file in read_rows(folder, "raw_objects") if file["bucket"] == name]


def get_validation_errors(request) -> dict[str, str]:
    if not isinstance(request, dict):
        return {"body": "not_json" if request is INVALID_JSON else "not_object"}
    errors = {}
    for name, min_length in zip(FIELDS, (1, 10, 4, 1)):
        if name not in request:
            errors[name] = "missing"
        elif not isinstance(request[name], str):
            errors[name] = "not_string"
        elif len(request[name]) < min_length:
            errors[name] = "too_short"
    return errors


def read_archive_copies(folder: str) -> dict[str, list[dict]]:
    """Return valid archived events grouped by feedback ID, earliest stored copy first."""
    files = sorted(
        bucket(folder, "raw-feedback"),
        key=lambda file: (file["stored_at"], file["object_path"]),
    )
    copies = [
        {"stored_at": file["stored_at"], **{name: event[name] for name in EVENT_FIELDS}}
        for file in files
        if isinstance(event := parse_strict_json(file["body"]), dict)
        and all(isinstance(event.get(name), str) for name in EVENT_FIELDS)
    ]
    return group_by(copies, lambda copy: copy["feedback_id"])


def read_landed_messages(folder: str) -> list[dict]:
    def parse_leading_json_object(value: bytes | None) -> dict:
        text = (value or b"").decode(errors="replace").lstrip(" \t\r\n")
        try:
            parsed = json.JSONDecoder().raw_decode(
                text.replace("'", '"') if text.startswith("{'") else text
            )[0]
        except ValueError:
            return {}
        return parsed if isinstance(parsed, dict) else {}

    return [
        message | _cast_fields(parse_leading_json_object(message["value"]))
        for message in read_rows(folder, "feedback_topic")
    ]


def compute_landing_coverage(folder: str) -> list[dict]:
    return [
        {
            "topic_partition": partition,
            "landed_rows": len(rows),
            "distinct_offsets": len({row["topic_offset"] for row in rows}),
            "first_offset": min(row["topic_offset"] for row in rows),
            "last_offset": max(row["topic_offset"] for row in rows),
            "empty_rows": sum(
                all(row[name] is None for name in FIELDS) for row in rows
            ),
        }
        for partition, rows in group_by(
            read_landed_messages(folder), lambda row: row["topic_partition"]
        ).items()
    ]


def read_validated_messages(folder: str) -> list[dict]:
    def validate_message(message: dict) -> dict:
        text = (message["value"] or b"").decode(errors="ignore").strip()
        payload = parse_strict_json(text)
        fields = payload if isinstance(payload, dict) else {}
        row = message | _cast_fields(fields)
        reasons = {
            "blank": not text,
            "not_json": payload is INVALID_JSON,
            "not_object": not isinstance(payload, dict),
            "bad_comment": not isinstance(fields.get("comment"), str | None),
            "bad_date": fields.get("feedback_date") is not None
            and row["feedback_date"] is None,
            "too_long": len(row["username"] or "") > 255
            or len(row["campaign_id"] or "") > 50,
        }
        return row | {
            "reason": next((name for name in reasons if reasons[name]), None),
            "excerpt": text[:200],
        }

    return [
        validate_message(message) for message in read_rows(folder, "feedback_topic")
    ]


def read_enriched_messages(folder: str) -> list[dict]:
    return [
        row | enricher(folder)(row["comment"])
        for row in read_validated_messages(folder)
        if row["reason"] is None
    ]


def tokenize(text: str | None) -> list[str]:
    unsegmented_scripts = r"\p{Script=Han}\p{Script=Hiragana}\p{Script=Katakana}"
    return regex.findall(
        rf"[{unsegmented_scripts}]|(?:(?![{unsegmented_scripts}])[\p{{L}}\p{{M}}])+",
        (text or "").lower(),
    )


def score(text: str, lexicon: dict[str, dict]) -> float:
    words = regex.findall(r"[\p{L}\p{Nd}']+", text)
    lowercase_words = [word.lower() for word in words]
    kinds = [lexicon.get(word, {}).get("kind") for word in lowercase_words]
    total = Decimal(0)
    for index in (index for index, kind in enumerate(kinds) if kind == "valence"):
        weight = lexicon[lowercase_words[index]]["weight"]
        valence = abs(weight)
        if not any(map(str.islower, words[index])) and any(map(str.islower, text)):
            valence += Decimal("0.733")
        if index and kinds[index - 1] == "modifier":
            valence += lexicon[lowercase_words[index - 1]]["weight"]
        valence *= weight.compare(0)
        if "negator" in kinds[max(0, index - 3) : index]:
            valence *= Decimal("-0.74")
        if "but" in lowercase_words:
            valence *= Decimal("0.5" if index < lowercase_words.index("but") else "1.5")
        total += valence
    raw_score = float(
        total + total.compare(0) * Decimal("0.292") * min(text.count("!"), 4)
    )
    return round(raw_score / math.sqrt(raw_score * raw_score + 15), 4)


@cache
def enricher(folder: str) -> Callable[[str | None], dict]:
    token_counts = defaultdict(Counter)
    for sample in read_rows(folder, "language_samples"):
        if tag := re.sub(
            r"^zh-(cn|tw|hans|hant)$", "zh", (sample["lang"] or "").lower().strip()
        ):
            for token in tokenize(sample["sample_text"]):
                token_counts[token][tag] += 1
    calls = sorted(
        read_rows(folder, "translation_calls"),
        key=lambda call: (call["called_at"], call["call_id"]),
    )
    successful_calls = [
        call for call in reversed(calls) if call["translated"] is not None
    ]
    translations = {
        (call["lang"], call["source_text"]): call["translated"].strip()
        for call in successful_calls
    }
    lexicon = {
        entry["token"]: entry for entry in read_rows(folder, "sentiment_lexicon")
    }

    def enrich(comment: str | None) -> dict:
        text = (comment or "").strip()
        lang_scores = Counter()
        for token in tokenize(text):
            lang_scores += {
                lang: 1000 * count // token_counts[token].total()
                for lang, count in token_counts[token].items()
            }
        lang = min(
            lang_scores, key=lambda lang: (-lang_scores[lang], lang), default="en"
        )
        lang = lang if lang in "en fr es de it pt ar zh ja hi".split() else "en"
        translation = translations.get((lang, text))
        method = (
            "en"
            if lang == "en"
            else (
                "translated"
                if translation and translation.lower() != text.lower()
                else "fallback"
            )
        )
        english_text = translation if method == "translated" else text
        sentiment_score = score(english_text, lexicon)
        return {
            "sentiment_score": sentiment_score,
            "sentiment_label": (
                "positive"
                if sentiment_score >= 0.05
                else "negative" if sentiment_score <= -0.05 else "neutral"
            ),
            "lang": lang,
            "comment_en": english_text or None,
            "sentiment_method": f"vader_{method}",
        }

    return enrich


def read_campaign_products(folder: str) -> dict[str, str | None]:
    return {
        row["campaign_id"]: row["product"]
        for row in read_rows(folder, "campaign_product_mapping")
    }


def _cast_fields(payload: dict) -> dict:
    fields = {name: as_text(payload.get(name)) for name in (*FIELDS, "feedback_id")}
    return fields | {"feedback_date": parse_lenient_date(fields["feedback_date"])}

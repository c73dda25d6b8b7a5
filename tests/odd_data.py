"""Small, skewed datasets with nulls, ties, duplicates and edge cases. One hot value fills about a third of each column.

All data is synthetic, including the deliberately corrupted messages and files.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from tillvoice.sources.datasets import DATASET_SCHEMAS

START = datetime(2025, 7, 1, tzinfo=UTC)
USERS = ["guest", "ana", "Ana", " ana", "bo", "cy", "dee", "éa", "𝒵", "ｚ", "", None]
PRODUCTS = [
    "Soup",
    "soup",
    "Pie, Large",
    'Wrap 12"',
    "Dip \\ promo",
    "Tea",
    "Bun",
    "",
    None,
]
COUNTRIES = ["Norland", "Île", "norland ", "", None]
CAMPAIGNS = ["CAMP1", "CAMP2", "CAMP3", "camp1", "CAMP4", "CAMP5", "", None]
LABELS = ["negative", "positive", "positive", "neutral", "Positive", "", None]
DAYS = [
    date(2025, 3, 3) + timedelta(days)
    for days in (0, 1, 6, 7, 13, 14, 21, 28, 29, 30, 31, 60, 90, 95, -100)
]
DAYS += [date(1970, 1, 1), date(2052, 2, 29), None]
AMOUNTS = [
    *map(Decimal, "5.00 1.00 0.99 25.00 25.01 -5.00 0.00 10.01 99999999.99".split()),
    None,
]
QUANTITIES = [1, 2, 5, 0, -1, 2**31 - 1, None]
SCORES = [None, 0.25, -0.25, 0.05, 0.0, -0.0, 0.1, 1]
LONG_TEXTS = [
    f"{word} is what I say " * 8
    for word in ("good", "bad", "fine", "odd", "new", "old")
]
COMMENTS = [
    "The soup is good",
    "The soup is not very GOOD!!",
    "GOOD BAD",
    "bad but good, but bad!!!!!!",
    "never a b good. never a b c good",
    "It isn't slightly bad",
    "\u00a0the soup is bad\u3000",
    "La soupe est bonne",
    " La soupe est bonne\n",
    "la soupe est froide",
    "Die Suppe ist gut",
    "Die Suppe ist SUPER",
    "Die Suppe",
    "汤很好。",
    "スープはいいです",
    "खाना अच्छा है",
    "de soep is goed",
    "👍 123",
    " \t",
    "",
    None,
]
NUMERIC_STRINGS = [
    "2",
    "1",
    "0",
    "-1",
    "0.5",
    "2.9",
    " 4\t",
    "+3",
    "1e1",
    "1.25E1",
    ".5",
    "5.",
    "007",
    "1.005",
    "-1.005",
]
NUMERIC_STRINGS += [
    "2147483647",
    "2147483648",
    "99999999.994",
    "99999999.995",
    "1e30",
    "-0.001",
    "0e50",
    "two",
    "4,5",
    "€5",
]
NUMERIC_STRINGS += [
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "1_0",
    "٣",
    ".",
    "e5",
    "1 2",
    " ",
    "",
    None,
]
DATE_STRINGS = [
    "2025-07-01",
    "2025-07-02",
    "2025-06-30",
    "2025-7-1",
    "2025-02-30",
    " 2025-07-01 ",
    "2025-07-01 late",
]
DATE_STRINGS += [
    "2025-07-01T23:30:00-04:00",
    "01/07/2025",
    "2025",
    "2025-7",
    "2025-07 x",
    "not-a-date",
    "20250701",
    "",
]
DATE_STRINGS += [
    "2025-07-01\n",
    "+2025-07-01",
    "2025-07-011",
    "100%/../ä+ b=c",
    "x" * 300,
]

_VALID_JSON_FIELDS = (
    '"username": "ana", "feedback_date": "2025-07-01", "campaign_id": "CAMP1"'
)
MALFORMED_JSON = [
    *(
        "",
        " \n",
        "ping",
        "null",
        "5",
        '"text"',
        "true",
        "{}",
        "[]",
        "[{}]",
        "{},{}",
        "{}]",
        '{}],"x":[1',
        "{}{}",
    ),
    '{},{"seal":"end"}]} junk',
    "{'username': 'bo', 'feedback_date': '2025-07-01', 'campaign_id': 'CAMP1', 'comment': 'good'}",
    f'{{{_VALID_JSON_FIELDS}, "comment": "good"}} ack',
    f'{{{_VALID_JSON_FIELDS}, "comment": "good"}}}}',
    f'{{{_VALID_JSON_FIELDS}, "comment": "good",}}',
    f'{{{_VALID_JSON_FIELDS}, "comment": "cut',
    f'{{{_VALID_JSON_FIELDS}, "comment": "good"',
    f'{{{_VALID_JSON_FIELDS}, "comment": "no closing quote\n}}',
    f'{{{_VALID_JSON_FIELDS}, "comment": "bad \\x escape"}}',
    f'{{{_VALID_JSON_FIELDS}, "comment": "good", "extra": "raw\ttab"}}',
    f'{{{_VALID_JSON_FIELDS}, "comment": "good", "extra": 01}}',
    f'\n {{{_VALID_JSON_FIELDS}, "comment": " "}}\r\n',
    f'\u00a0{{{_VALID_JSON_FIELDS}, "comment": "good"}}',
    f'\ufeff{{{_VALID_JSON_FIELDS}, "comment": "good"}}',
    f'{{"comment": 1, {_VALID_JSON_FIELDS}, "comment": "last wins"}}',
    f'{{"comment": "first", {_VALID_JSON_FIELDS}, "comment": null}}',
    f'{{{_VALID_JSON_FIELDS}, "Comment": "wrong case"}}',
    f'{{{_VALID_JSON_FIELDS}, " comment": "padded key", "seal": "end", "broken_text": "x"}}',
    f'{{{_VALID_JSON_FIELDS}, "c\\u006fmment": "say \\"good\\" \\u0022 \\\\", "device": {{"os": 1, "os": 2}}, "": []}}',
    f'{{{_VALID_JSON_FIELDS}, "comment": "\ufffd 100%FD %25"}}',
    *(
        f'{{{_VALID_JSON_FIELDS}, "comment": {value}}}'
        for value in ('""', "0", "7.5", "false", '["cold"]', "{}", '"5"', '"null"')
    ),
    '{"username": 4417, "feedback_date": 2025, "campaign_id": true, "feedback_id": 7}',
    '{"username": ["a"], "feedback_date": null, "campaign_id": "ABC", "feedback_id": ""}',
    json.dumps(
        {
            "username": "𝒵" * 255,
            "feedback_date": "2025-07-01",
            "campaign_id": "𝒵" * 50,
            "comment": "fits",
        }
    ),
    json.dumps(
        {
            "username": "u" * 256,
            "feedback_date": "2025-07-01",
            "campaign_id": "CAMP1",
            "comment": "long",
        }
    ),
    json.dumps(
        {
            "username": "u",
            "feedback_date": "2025-07-01",
            "campaign_id": "𝒵𝒵𝒵",
            "comment": "short",
        }
    ),
]
CSV_FILES = [
    "",
    "\ufeff",
    "username,sale_date\n",
    "username,sale_date,country,product,quantity,unit_price,total_amount\nana,2025-07-01,X,Soup,1,2.5,2.5\n"
    * 2,
    '\ufeff\r\n  \r\n"product",quantity,till,product,,Country\r\n'
    '"Pie, ""Large""",+7,9999999999,no,x,y\r\n\r\n"",-1\r\n',
    'sale_date,total_amount, country\n2025-07-01 10:00:00, 1e3 ,a\\,b,c,d\n2025-07-02,.5\n\t\n,\n"2025-07-03"',
    "sale_date,quantity,unit_price\n2025-02-28,99999999999999999999,2025-07-01 24:00:00\n2024-02-29, 1,2025-07-01",
    "sale_date,username\n2025-07-01 23:59:59,a\rb\n2025-07-01, b \n",
]


class RowGenerator(random.Random):
    """Generate random rows, skewed toward the first value in each list of candidates."""

    def draw(self, values: list):
        return values[0] if self.random() < 0.3 else self.choice(values)

    def row(self, *columns: list) -> tuple:
        return tuple(map(self.draw, columns))

    def moment(self, num_intervals: int = 200) -> datetime:
        return START + timedelta(
            minutes=15 * self.randrange(num_intervals),
            microseconds=self.choice([0, 0, 1, 120]),
        )

    def numbered(self, rows: list[tuple]) -> list[tuple]:
        """Add 25% more rows as duplicates, shuffle, and prepend non-consecutive IDs."""
        rows = rows + self.choices(rows, k=len(rows) // 4)
        self.shuffle(rows)
        return [(3 * index + 1, *row) for index, row in enumerate(rows)]

    def request(self) -> dict:
        values = self.row(
            USERS, DATE_STRINGS[:3] * 20 + DATE_STRINGS, CAMPAIGNS, COMMENTS[1:]
        )
        return dict(
            zip(("username", "feedback_date", "campaign_id", "comment"), values)
        )

    def bodies(self, count: int) -> list[str]:
        """Return `count` random JSON events, one event per date string, and the malformed payloads."""
        overrides = [
            {"feedback_id": f"event-{self.draw(list(range(150)))}"}
            for _ in range(count)
        ]
        overrides += [
            {"feedback_id": text, "username": "bo", "feedback_date": text}
            for text in DATE_STRINGS
        ]
        events = [
            {**self.request(), **override, "ingested_at": "just now"}
            for override in overrides
        ]
        return [
            json.dumps(event, ensure_ascii=self.random() < 0.5) for event in events
        ] + MALFORMED_JSON

    def sales_curated(self) -> list[tuple]:
        columns = (USERS, DAYS, COUNTRIES, PRODUCTS, QUANTITIES, AMOUNTS, AMOUNTS)
        return self.numbered([self.row(*columns) for _ in range(600)])

    def sales_raw(self) -> list[tuple]:
        texts = [
            "ana",
            "bo",
            " padded ",
            'a "b", c\\',
            "two\nlines",
            "u" * 100,
            "𝒵" * 255,
            "u" * 256,
            "",
            None,
        ]
        metadata_columns = (
            ["a.csv", "b.csv", "A.csv", "c/d.csv"],
            [START + timedelta(days) for days in range(3)],
        )
        data_columns = (
            texts,
            [*DATE_STRINGS, None],
            texts[:2] * 5 + texts,
            texts,
            NUMERIC_STRINGS,
            NUMERIC_STRINGS,
            NUMERIC_STRINGS,
        )
        retracted_sale_rows = [
            (
                "e.csv",
                START + timedelta(days),
                "ana",
                "2025-07-01",
                "X",
                "Tea",
                quantity,
                "1",
                "1",
            )
            for days, quantity in enumerate(["1", "0"])
        ]
        return self.numbered(
            [self.row(*metadata_columns, *data_columns) for _ in range(600)]
            + retracted_sale_rows
        )

    def feedback_curated(self) -> list[tuple]:
        rows = [
            self.row(USERS, DAYS, CAMPAIGNS, COMMENTS, SCORES, LABELS)
            for _ in range(500)
        ]
        null_rows = [
            (None, None, None, None, self.draw(SCORES[:2]), None) for _ in range(40)
        ]
        shared_comment_rows = [
            (username, DAYS[0], "CAMP2", f" {text}", 0.5, "positive")
            for index, text in enumerate(LONG_TEXTS)
            for username in (
                "guest",
                f"ring{index * 5 % 7}",
                f"ring{(index + 1) * 5 % 7}",
            )
        ]
        return self.numbered(rows + null_rows + shared_comment_rows)

    def feedback_requests(self) -> list[tuple]:
        return self.numbered(
            [(self.moment(), body) for body in [None, *self.bodies(80)]]
        )

    def feedback_topic(self) -> list[tuple]:
        values = [text.encode() for text in self.bodies(300)]
        values += [
            None,
            b"\xff\xfe",
            b'\xff{"comment": "good"}',
            b'{"comment": "caf\xe9 \xef\xbf\xbd %FD good"}',
        ]
        rows = [
            (self.draw([0, 1, 2]), 65_400 + self.randrange(300), self.moment(), value)
            for value in values
        ]
        return self.numbered(rows)

    def raw_objects(self) -> list[tuple]:
        json_arrays = [
            "",
            "[]",
            " [ ] ",
            "[1,]",
            "[{}] x",
            '{"export": []}',
            *(f"[{text}]" for text in MALFORMED_JSON),
        ]
        json_arrays.append(json.dumps([self.request() for _ in range(40)], indent=1))
        json_arrays.append(
            json.dumps(
                [
                    None,
                    5,
                    f'{{{_VALID_JSON_FIELDS}, "comment": "in a string"}}',
                    [self.request()],
                    "",
                ]
            )
        )
        buckets = {
            "raw-feedback": self.bodies(200),
            "raw-sales": CSV_FILES,
            "backfill": json_arrays,
        }
        return [
            (f"{bucket}/{index}", bucket, self.moment(8) - timedelta(seconds=5), body)
            for bucket, bodies in buckets.items()
            for index, body in enumerate(bodies)
        ]

    def translation_calls(self) -> list[tuple]:
        responses = {
            ("fr", "La soupe est bonne"): [
                None,
                " The soup is good ",
                "The soup is bad",
            ],
            ("fr", "la soupe est froide"): [None, None],
            ("es", "la soupe est froide"): ["asked in the wrong language"],
            ("de", "Die Suppe ist gut"): [" ", "The soup is good"],
            ("de", "Die Suppe ist SUPER"): ["die suppe ist super"],
            ("de", "Die Suppe"): [None, None, None],
            ("zh", "汤很好。"): [None, None, None, "The soup is very good!"],
            ("ZH", " 汤很好。"): [""],
            ("nl", "de soep is goed"): ["the soup is good"],
        }
        calls = [
            (START - timedelta(hours=index // 2), *request_key, response)
            for request_key in responses
            for index, response in enumerate(responses[request_key])
        ]
        return [(call_id, *call) for call_id, call in enumerate(calls)]

    def language_samples(self) -> list[tuple]:
        tags = [
            "en",
            "EN ",
            "fr",
            "de",
            "zh-CN",
            "ja",
            "hi",
            "nl",
            "pt-BR",
            " ",
            "",
            None,
            "es",
            "en",
            "fr",
        ]
        texts = [*COMMENTS[:2], COMMENTS[7], COMMENTS[10], *COMMENTS[13:17]]
        texts += ["la sopa", "la", "la", "la", "die", " \n", None]
        return self.numbered(list(zip(tags, texts, strict=True)))

    def mapping_submissions(self) -> list[tuple]:
        columns = ([*CAMPAIGNS, "NEW", "c" * 51], ["Soup", "Tea", None, "p" * 256])
        return self.numbered(
            [(self.moment(40), *self.row(*columns)) for _ in range(250)]
        )

    def campaign_product_mapping(self) -> list[tuple]:
        return [
            ("CAMP1", "Soup"),
            ("CAMP2", "Soup"),
            ("CAMP3", None),
            ("", "Tea"),
            ("IDLE", "Unsold"),
        ]

    def sentiment_lexicon(self) -> list[tuple]:
        weights_by_kind = {
            "valence": {"good": "1.9", "bad": "-2.5", "super": "0.2", "soup": "0"},
            "modifier": {"very": "0.293", "slightly": "-0.293"},
            "negator": {"not": "0", "never": "0", "isn't": "0"},
        }
        return [
            (word, kind, Decimal(weight))
            for kind in weights_by_kind
            for word, weight in weights_by_kind[kind].items()
        ]

    def quality_rules(self) -> list[tuple]:
        columns_by_table = {
            "sales_curated": [
                "product",
                "unit_price",
                "quantity",
                "sale_date",
                "Product",
                None,
            ],
            "feedback_curated": ["sentiment_score", "sentiment_label"],
            "nowhere": ["product"],
        }
        rule_params = (
            [None, 0.99, 1.0],
            [None, 0.1, 25.0],
            [None, [], ["Soup", None, "neutral"]],
        )
        rules = [
            (
                self.draw(["one", "two", "three", "four"]),
                table,
                rule_type,
                (column, *self.row(*rule_params)),
                None,
            )
            for table, columns in columns_by_table.items()
            for column in columns
            for rule_type in ("exists", "not_null", "between", "in_set", "unique") * 2
        ]
        rules.append(
            (
                "alone",
                "campaign_product_mapping",
                "not_null",
                ("campaign_id", None, None, None),
                "info",
            )
        )
        rules.append(("bare", "sales_curated", "exists", None, None))
        return self.numbered(rules)


def generate_datasets(seed: int = 1) -> dict[str, list[tuple]]:
    return {
        name: getattr(RowGenerator(f"{name} {seed}"), name)()
        for name in DATASET_SCHEMAS
    }

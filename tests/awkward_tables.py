"""Small input tables of edge cases: nulls, ties, duplicates, boundary values and keys unsafe for file names.

All text, addresses and numbers here, including the corrupt JSON, are synthetic test data.
"""

from __future__ import annotations

import json
import random
from decimal import Decimal
from pathlib import Path

from tests.support import (
    append_rows,
    timestamp_at,
    make_chat_request,
    make_chat_response,
)

SECONDS_PER_DAY = 86_400
KEYS = ["hot", "Hot", "_under", ".dot", "with space", "ünï", "", "a/b", "it's"]
URLS = [
    f"https://site.example/{name}"
    for name in ("a", "b", "blog/c", "report-d", "é", "\U0001f642", "￮")
]
BAD_URLS = [
    None,
    "",
    "site.example/a",
    "ftp://site.example/a",
    "https://",
    "HTTP://X.example:80/ a",
]
TEXTS = [
    None,
    "",
    " \t\n",
    "... !!!",
    "Zero trust, ZERO-TRUST and zero trustee. Audit audit audit",
    "Ada Quill of Quill Labs met ada\nquill; Acme beat ACME Corp.",
    "Write to ada@mail.example1b@mail.example or é4000 1234 5678 9010é, +1 (555) 010-0199, 555-010-0100, 10.0.0.1.",
    "a secret",
    "plan for the top secret plan",
    "İstanbul ΟΔΟΣ x² agent budget",
    "word " * 99 + "end. more words",
    "Short one. " + "word " * 120,
    "word " * 101,
]
TERMS = [
    ("topic", "security", ["zero trust", "Zero  Trust", "audit audit", None]),
    ("topic", "finance", ["audit", "budget", "--"]),
    ("topic", "agents", ["agent", "οδος"]),
    ("entity", "person", ["Ada Quill"]),
    ("entity", "organization", ["Quill Labs", "quill", "İstanbul"]),
    ("entity", "product", ["QUILL", "x²"]),
    ("competitor", "O'Acme ${x} \\", ["acme", "acme corp"]),
    ("blocked", "confidential", ["secret plan", "top secret"]),
    ("blocked", "abuse", ["top secret plan"]),
]
ENDPOINTS = [
    ("main", 2, 500, "backup"),
    ("backup", None, 200, "main"),
    ("lone", 1, None, "gone"),
    ("self", 0, 0, "self"),
]
PRICES = [
    ("small", -SECONDS_PER_DAY, "0.000001"),
    ("small", 60, "9.5"),
    ("small", 60, "0.25"),
    ("large", SECONDS_PER_DAY, "999999.999999"),
]


def write_tables(data_dir: Path, seed: int = 0) -> None:
    """Write all input tables, each as two files, by sampling from the edge cases above."""
    for name, rows in _RandomRowGenerator(seed).tables().items():
        append_rows(data_dir, name, rows[::2])
        append_rows(data_dir, name, rows[1::2])


class _RandomRowGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        fetches = [self.fetch(i) for i in self.ids(60)]
        usage = [self.usage(i) for i in self.ids(200)]
        payloads = [self.payload(i * 3, fetches) for i in self.ids(90)]
        terms = [(name, label, term) for name, label, words in TERMS for term in words]
        return {
            "page_manifest": [
                {
                    "entry_id": i,
                    "source_key": self.choice([self.key(), None, "  "][: 1 + i % 3]),
                    "url": self.url(),
                }
                for i in self.ids(60)
            ],
            "page_fetches": fetches,
            "page_docs": [
                {"source_key": key, **self.document(key)}
                for key in [*KEYS[:-2], *map(str, range(25))]
            ],
            "staged_files": [
                {
                    "write_id": i,
                    "source_key": self.key(),
                    "written_at": self.time(),
                    "file_text": self.json_text(),
                }
                for i in self.ids(60)
            ],
            "topic_labels": [
                {
                    "label_id": i,
                    "source_key": self.key(),
                    "topic": self.choice(["agents", "it's", None]),
                }
                for i in self.ids(40)
            ],
            "watch_terms": [
                {"term_id": i, "list_name": name, "term": term, "term_label": label}
                for i, (name, label, term) in enumerate(terms)
            ],
            "gateway_usage": usage + usage[:1] * 50 + usage[:20],
            "gateway_payloads": payloads + payloads[:1] * 20 + payloads[:9],
            "gateway_endpoints": [
                dict(
                    zip(
                        ("endpoint", "rpm_limit", "tpm_limit", "fallback_endpoint"), row
                    )
                )
                for row in ENDPOINTS
            ],
            "gateway_callers": [
                {"caller_id": i, "caller_name": "twin", "caller_kind": "user"}
                for i in (1, 2)
            ],
            "model_prices": [
                {
                    "price_id": i,
                    "model_name": model,
                    "valid_from": timestamp_at(offset_seconds),
                    "input_price": Decimal(price),
                    "output_price": Decimal("0.000003"),
                }
                for i, (model, offset_seconds, price) in enumerate(PRICES)
            ],
            "pages": [
                {"page_id": row["fetch_id"], "url": self.url(), "html": row["html"]}
                for row in fetches
            ],
            "documents": [{"doc_id": i, "text": text} for i, text in enumerate(TEXTS)],
        }

    def ids(self, n: int) -> list[int]:
        return self.sample(range(-5, n - 5), n)

    def key(self) -> str:
        return self.choice(["hot", self.choice(KEYS), str(self.randrange(30))])

    def url(self) -> str | None:
        return self.choice(URLS * 3 + BAD_URLS)

    def time(self):
        return timestamp_at(
            self.choice([0, SECONDS_PER_DAY, 29 * SECONDS_PER_DAY])
            + self.choice([-60, -0.000001, 0, 0, 30, 59.999999, 60, 90, 3600])
        )

    def maybe(self, value):
        return None if self.random() < 0.15 else value

    def some(self, factory) -> list | None:
        return self.maybe([self.maybe(factory()) for _ in range(self.randrange(4))])

    def name(self) -> str | None:
        return self.choice(
            [None, "", " ", "Ada Quill", " ada\t QUILL ", "Adá Quill", "Video", "image"]
        )

    def named(self, *fields: str, **extra_fields) -> dict:
        return {**{name: self.name() for name in fields}, **extra_fields}

    def document(self, key: str) -> dict:
        def make_link():
            return self.choice(
                [
                    self.url(),
                    " /about ",
                    "mailto:a@mail.example",
                    "//CDN.example:8/x",
                    "#top",
                ]
            )

        def make_section():
            return self.named(
                "heading", body_text=self.choice(TEXTS), key_points=self.some(self.name)
            )

        def make_chapter():
            return self.named(
                "chapter_title",
                chapter_number=self.maybe(1),
                sections=self.some(self.name),
            )

        dates = [
            "2024-02-29",
            "2025-02-29",
            " 2025-03 ",
            "2025",
            "2025-03-05T10:00:00",
            "March 5",
            "",
            None,
        ]
        metadata = self.named(
            "title",
            source_url=self.url(),
            language=self.choice(["en", "EN", "eng", None]),
            publish_date=self.choice(dates),
            content_type=self.choice(
                ["ebook_toc", "Ebook_toc", "article", "article", "report", "", None]
            ),
            tags=self.some(self.name),
        )
        quotes = self.some(lambda: self.named("text", "speaker", "speaker_title"))
        compliance = self.named(
            "privacy_policy_url",
            cookie_consent_required=self.choice([True, False, None]),
            third_party_services=self.some(self.name),
        )
        extracted_at = self.choice(
            ["2025-03-09T02:30:00", "2025-11-02T01:30:00.000001", "soon", None]
        )
        return {
            "page_metadata": self.maybe(metadata),
            "authors": self.some(lambda: self.named("name", "organization")),
            "content_body": self.maybe(
                self.named("headline", sections=self.some(make_section), quotes=quotes)
            ),
            "ebook_structure": self.maybe(
                self.named("ebook_title", chapters=self.some(make_chapter))
            ),
            "calls_to_action": self.some(
                lambda: self.named("cta_text", cta_url=make_link())
            ),
            "related_content": self.some(lambda: {"url": make_link()}),
            "embedded_media": self.some(
                lambda: self.named("media_type", "platform", "embed_url")
            ),
            "compliance": self.maybe(compliance),
            "_pipeline": dict(
                source_key=key,
                extraction_timestamp=extracted_at,
                model_endpoint=self.maybe("main"),
            ),
        }

    def json_text(self) -> str:
        doc = self.document("other")
        mistyped_fields = {
            "authors": "none",
            "page_metadata": {"title": 7, "tags": "x", "content_type": "ebook_toc"},
            "x": 1,
        }
        text = json.dumps(
            self.choice([doc, doc, {**doc, **mistyped_fields}, {}]),
            indent=self.choice([None, 2]),
        )
        corrupt_texts = [
            text[:-1],
            text + "}",
            f"{text},{text}",
            f"[{text}]",
            "null",
            "",
        ]
        return self.choice([text] * 8 + [f"\n {text}\r\n", *corrupt_texts])

    def fetch(self, fetch_id: int) -> dict:
        return {
            "fetch_id": fetch_id,
            "source_key": self.key(),
            "url": self.url() or "",
            "fetched_at": self.time(),
            "status_code": self.choice([200, 200, 200, 200, 399, 400, None]),
            "html": self.choice(
                [None, "", "<h1>A</h1>", "<h1>A</h1>", "<h1>a</h1>\r\n\U0001f642"]
            ),
        }

    def usage(self, request_id: int) -> dict:
        requested_at = self.time()
        return {
            "request_id": request_id,
            "trace_id": self.choice([0, self.randrange(60), self.randrange(60)]),
            "attempt": self.randint(1, 3),
            "requested_at": requested_at,
            "logged_at": requested_at
            + (
                timestamp_at(self.choice([0, 1, 600, 600.000001, 3 * SECONDS_PER_DAY]))
                - timestamp_at(0)
            ),
            "caller_id": self.choice([1, 2, 3, None]),
            "endpoint": self.choice(["main", "main", "backup", "lone", "self", "gone"]),
            "model_name": self.choice(["small", "Small", "large", None]),
            "task": self.choice(
                ["extract_page", "extract_page", "extract_page", "chat", None]
            ),
            "source_key": self.maybe(self.key()),
            "status_code": self.choice([200, 200, 399, 429, 500, 503, 504, None]),
            "input_tokens": self.choice([None, 0, 100, 3_000_000_000]),
            "output_tokens": self.maybe(self.choice([0, 100])),
            "latency_ms": self.maybe(self.randrange(5)),
        }

    def payload(self, request_id: int, fetches: list[dict]) -> dict:
        page = self.choice(fetches)
        prompt = self.choice(
            [f"Source URL: {page['url']}\n\nHTML:\n{page['html']}", self.choice(TEXTS)]
        )
        prior_messages = [("system", "a secret"), ("user", self.choice(TEXTS))]
        request = make_chat_request(
            *prior_messages, (self.choice(["user", "x"]), prompt)
        )
        doc = self.json_text()
        completions = [doc] * 4 + [
            f"```json\n{doc}\n``` done",
            f"```\n{doc}",
            f"``` {doc} ```",
            f" ```\n{doc}\n```",
        ]
        response = make_chat_response(self.choice([*completions, self.choice(TEXTS)]))
        invalid_responses = [
            None,
            response[:-2],
            '{"error": {"code": 429}}',
            '{"error": null, "choices": []}',
            "[]",
        ]
        return {
            **self.usage(request_id),
            "source_key": self.maybe(page["source_key"]),
            "status_code": self.choice([200, 200, 200, 200, 500, None]),
            "request_body": self.choice([request] * 8 + [None, request + "x", "{}"]),
            "response_body": self.choice([response] * 15 + invalid_responses),
        }

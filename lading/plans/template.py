"""Extraction templates: a document layout described as data.

A :class:`Template` holds the label rewrites, anchors and field rules (Java
regular expressions) for one broker's confirmation layout.  The extraction
operators only read these attributes, so supporting another layout means
building another template, not writing another extractor.

All patterns are Java regexes built from the Unicode-safe classes in
:mod:`lading.functions.regex`; letter case is ignored while matching and kept
in results.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from lading.functions.regex import CI, CIS, DIGIT, NOT_WORD_AFTER, NOT_WORD_BEFORE, S, WS, quote
from lading.functions.text import FREIGHT_LABEL_REWRITES, Rewrite


def _label(word: str) -> str:
    """A label: its word, then any run of colons and whitespace."""
    return f"{word}[:{WS}]*"


@dataclass(frozen=True)
class StopRules:
    """Rules for one kind of stop (pickups or deliveries)."""

    kind: str  # output value of the ``kind`` column
    marker: str  # a numbered marker such as ``Pickup # 2``
    keyword_block: str  # group 1: a block opened by the bare kind word
    customer: str
    address: str
    address_cleanup: str | None  # deleted from the address when set
    city_state: str
    zipcode: str
    date: str
    times: str


@dataclass(frozen=True)
class Template:
    """Rewrites, anchors and field rules for one confirmation layout."""

    name: str
    broker_name: str
    label_rewrites: tuple[Rewrite, ...]
    section_start: str
    section: str
    phone: str
    fax: str
    email: str
    postal_address: str
    load_number: str
    total_pay: str
    carrier_start: str
    carrier: tuple[str, ...]
    block_cutoff: str
    pickup: StopRules
    delivery: StopRules
    max_stops: int = 3
    extra: dict = field(default_factory=dict)

    def with_broker(self, broker_name: str) -> "Template":
        """The same layout for another broker name."""
        return replace(
            self,
            broker_name=broker_name,
            extra={**self.extra, "broker_pattern": _broker_pattern(broker_name)},
        )

    @property
    def broker_pattern(self) -> str:
        return self.extra.get("broker_pattern") or _broker_pattern(self.broker_name)

    def stops(self, kind: str) -> StopRules:
        return self.pickup if kind == self.pickup.kind else self.delivery


def _broker_pattern(name: str) -> str:
    return CI + "(" + quote(name) + r"\.?)"


def _phone_after(label: str) -> str:
    # optional "(", 3 digits, optional ")", at most one "-" or whitespace,
    # 3 digits, at most one "-" or whitespace, 4 digits
    sep = f"[-{WS}]?"
    return CI + _label(label) + rf"(\(?{DIGIT}{{3}}\)?{sep}{DIGIT}{{3}}{sep}{DIGIT}{{4}})"


def _stop_rules(kind: str, word: str, kind_stop: str, date_label: str, time_label: str,
                shortest_address: bool) -> StopRules:
    street = f"[0-9A-Za-z.,#\\-{WS}]"
    if shortest_address:
        address = (
            CI + f"Address{S}*#1[:{WS}]*({street}+?)(?:\\n|Pick(?:up)?{S}*Time|\\z)"
        )
        cleanup = None
    else:
        address = CI + f"Address{S}*#1[:{WS}]*({street}+)"
        # "Delivery Time" and the time-like run after it: characters U+0020 to
        # U+0045, a-e, and the letters T, t, P, p, M, m.
        cleanup = (
            CI + NOT_WORD_BEFORE + f"Delivery{S}*Time[:{WS}]*" + r"[\x{20}-\x{45}a-eTtPpMm]*"
        )
    return StopRules(
        kind=kind,
        marker=CI + f"{word}{S}*#{S}*{DIGIT}+",
        keyword_block=(
            CIS + word + NOT_WORD_AFTER + r"(.*?)(?=Pickup|Delivery|Send Invoice|Total|\z)"
        ),
        customer=(
            CI + _label("Customer")
            + f"([A-Z0-9 &.\\-]+?)(?={S}*(?:{kind_stop}|Address|City|Zip|Phone|\\z))"
        ),
        address=address,
        address_cleanup=cleanup,
        city_state=CI + _label("City") + f"([A-Za-z{WS}]+),{S}*([A-Z]{{2}})",
        zipcode=CI + f"Zip(?:{S}*Code)?[:{WS}]*([0-9]{{5}})",
        date=CI + f"{date_label}{S}*Date[:{WS}]*([0-9/]+)",
        times=(
            CI + f"(?:{time_label}{S}*Time|Time)[:{WS}]*([0-9:]+){S}*-{S}*([0-9:]+)"
        ),
    )


def carrier_values() -> dict[str, str]:
    """What each value of a carrier block may consist of, in the block's order."""
    return {
        "name": r"[A-Z0-9 &.\-]+",
        "mc": f"{DIGIT}+",
        "address": f"[0-9A-Za-z{WS}#.,\\-]+",
        "place": f"([A-Za-z{WS}]+),{S}*([A-Z]{{2}}){S}*({DIGIT}{{5}})",
        "phone": f"[{DIGIT}\\-{WS}()]+",
        "fax": f"[{DIGIT}\\-{WS}()]*",
        "contact": f"[A-Za-z{WS}\\-.,()]+",
    }


def freight_template(broker_name: str = "Example Brokers Inc") -> Template:
    """The load-confirmation layout the job was written for.

    Broker invoicing details follow ``Send Invoice to:``; the trip number and
    total pay are labelled anywhere; the carrier block follows ``Trailer VIN
    Number``; stops are numbered ``Pickup # n`` / ``Delivery # n`` sections,
    or, in layouts without numbers, blocks opened by the bare kind word.
    """
    value = carrier_values()
    closing = f"(?={S}*(?:Truck VIN Number|Trailer VIN Number|Total|Please Sign|\\z))"
    carrier = (
        f"Carrier{S}+({value['name']})",
        f"MC{S}*#[:{WS}]*({value['mc']})",
        _label("Address") + f"({value['address']})",
        _label("City") + value["place"],
        _label("Phone") + f"({value['phone']})",
        _label("Fax") + f"({value['fax']})",
        _label("Contact") + f"({value['contact']}?)" + closing,
    )
    return Template(
        name="freight",
        broker_name=broker_name,
        label_rewrites=FREIGHT_LABEL_REWRITES,
        section_start=CI + "Send Invoice to:",
        section=(
            CIS + "Send Invoice to:(.*?)(?=Total Carrier Pay|Carrier" + NOT_WORD_AFTER + r"|\z)"
        ),
        phone=_phone_after("Tel"),
        fax=_phone_after("Fax"),
        email=r"[\p{L}\p{N}_.\-]+@[\p{L}\p{N}_.\-]+\.[\p{L}\p{N}_]+",
        postal_address=(
            CI
            + f"({DIGIT}{{1,6}}{S}+[A-Za-z0-9#.,{WS}]+?){S}*(?:\\n|,)?{S}*"
            + f"([A-Za-z{WS}]+),{S}*([A-Z]{{2}}){S}*({DIGIT}{{5}})"
        ),
        load_number=CI + f"Trip{S}*#[:{WS}]*([A-Z0-9\\-]+)",
        total_pay=(
            CI + f"Total{S}*(?:To{S}*Pay|Carrier{S}*Pay)[:{WS}$]*([{DIGIT},]+\\.{DIGIT}{{2}})"
        ),
        carrier_start="Trailer VIN Number",
        carrier=carrier,
        block_cutoff=CIS + "(?:Send Invoice|Special Instructions|Total|Please Sign).*",
        pickup=_stop_rules("pickup", "Pickup", "Pick[^\\n]?Up", "Pick(?:up)?", "Pick(?:up)?",
                           shortest_address=True),
        delivery=_stop_rules("delivery", "Delivery", "Delivery", "Delivery", "Delivery",
                             shortest_address=False),
    )


FREIGHT = freight_template()

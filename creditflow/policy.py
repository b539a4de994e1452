"""The credit policy: thresholds, offered rates and refusal texts of the tree,
and the contract template.

The defaults are the production rules. A policy is a frozen value, so a job
that scores with a different policy states it in its call.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Refusal texts, verbatim as stored in existing decision logs (including their
# spelling); each is the common prefix, a space, then the specific reason.
REFUSAL_PREFIX = "Nie przyznano pożyczki. Powód:"
REASON_DIVERSIFIED = "zbyt duża dywersyfikacja posiadanych kredytów."
REASON_TOO_MANY_CARDS = (
    "zbyt duża liczba posiadanych kart kredytowych przy aktualnej dywersyfikacji kredytów."
)
REASON_INTEREST_FOR_MIX = (
    "zbyt duże oprocentowanie posiadanych zobowiązań przy aktualnej dywersyfikacja kredytów."
)
REASON_INTEREST_FOR_DEBT = (
    "zbyt duże oprocentowanie posiadanych zobowiązań przy aktulnym długu."
)

APPROVED_CLASSES = ("Good", "Standard")
LEAVES = ("L1", "L2", "L3", "L4", "L5", "L6", "L7", "L8")


@dataclass(frozen=True)
class CreditPolicy:
    """Parameters of the eight-leaf credit tree.

    Debt at or below ``debt_limit`` is low. On low debt a ``Bad`` mix is
    refused, ``Standard`` is judged on interest then cards, and any other mix
    (including NULL) is judged on cards alone. On high debt only the interest
    rate matters.
    """

    debt_limit: float = 1494.26
    cards_other_limit: float = 5.5
    cards_standard_limit: float = 7.5
    interest_standard_limit: float = 20.5
    interest_high_debt_limit: float = 14.5
    rate_good: float = 0.05
    rate_standard: float = 0.075
    mix_bad: str = "Bad"
    mix_standard: str = "Standard"
    reason_diversified: str = f"{REFUSAL_PREFIX} {REASON_DIVERSIFIED}"
    reason_too_many_cards: str = f"{REFUSAL_PREFIX} {REASON_TOO_MANY_CARDS}"
    reason_interest_for_mix: str = f"{REFUSAL_PREFIX} {REASON_INTEREST_FOR_MIX}"
    reason_interest_for_debt: str = f"{REFUSAL_PREFIX} {REASON_INTEREST_FOR_DEBT}"

    def with_rates(self, rate_good: float, rate_standard: float) -> "CreditPolicy":
        return replace(self, rate_good=float(rate_good), rate_standard=float(rate_standard))


DEFAULT_POLICY = CreditPolicy()


@dataclass(frozen=True)
class ContractTemplate:
    """Loan contract text. Only the borrower's name and the rate vary per row."""

    lender: str = "NaszSuperBank"
    amount_text: str = "1.000,00 PLN"
    term_text: str = "3 miesiace"
    folder: str = "umowy"
    file_suffix: str = "_umowa.pdf"

    def lines_before_name(self) -> list[str]:
        return ["", "", "", "", " " * 60 + "Umowa o zawarcie kredytu", "",
                "Strony umowy:", f"Pozyczkodawca: {self.lender}", "Pozyczkobiorca: "]

    def lines_between(self) -> list[str]:
        return ["", "Warunki kredytu:", f"Kwota kredytu: {self.amount_text}",
                f"Okres kredytowania: {self.term_text}", "Stopa oprocentowania: "]

    def lines_after_rate(self) -> list[str]:
        return ["", "Zobowiazania pozyczkobiorcy:", "1. Splacanie raty kredytu terminowo",
                "2. Utrzymanie pozytywnej historii kredytowej", "", "Zobowiazania pozyczkodawcy:",
                "1. Udzielenie kredytu na okreslonych warunkach",
                "2. Zapewnienie obslugi kredytu i informowania o ewentualnych zmianach",
                "", "", "",
                "Podpis klienta: " + "_" * 16 + " " * 21 + "Podpis reprezentanta banku: " + "_" * 16]


DEFAULT_TEMPLATE = ContractTemplate()

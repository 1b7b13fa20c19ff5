"""Code tables and classification rules of the feeds.

The tables below are the published meanings of the agency's codes and must
stay exactly as written for labels to match the source system.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label used when a sky or precipitation code is unknown ("no information").
NO_INFO = "정보없음"

# Mid-term sky condition codes and their labels.
SKY_LABELS = {"WB01": "맑음", "WB02": "구름조금", "WB03": "구름많음", "WB04": "흐림"}

# Mid-term precipitation codes and their labels.
PRECIP_LABELS = {
    "WB00": "강수없음",
    "WB09": "비",
    "WB10": "소나기",
    "WB11": "비/눈",
    "WB12": "눈",
    "WB13": "눈/비",
}

# Weather warning type codes and their labels.
WARNING_TYPES = {
    "W": "강풍",
    "R": "호우",
    "C": "한파",
    "D": "건조",
    "O": "해일",
    "N": "지진해일",
    "V": "풍랑",
    "T": "태풍",
    "S": "대설",
    "Y": "황사",
    "H": "폭염",
    "F": "안개",
}

# Warning level codes and their labels.
WARNING_LEVELS = {1: "예비", 2: "주의보", 3: "경보"}

# Warning command codes and their labels.
WARNING_COMMANDS = {
    1: "발표",
    2: "대치",
    3: "해제",
    4: "대치해제(자동)",
    5: "연장",
    6: "변경",
    7: "변경해제",
}

# Province spellings in the active-warning feed, mapped to the lookup's names.
ACTIVE_WARNING_ALIASES = {
    "강원도": "강원특별자치도",
    "제주도": "제주특별자치도",
    "전북자치도": "전라북도",
}

# Province spelling in the forest-fire feed, mapped to the lookup's name.
FIRE_RISK_ALIASES = {"전북특별자치도": "전라북도"}

# Province of a forecast region id, first matching rule wins:
# (exact ids, id prefixes, province).
PROVINCE_RULES = [
    (["11B10101"], [], "서울특별시"),
    (["11C20404"], [], "세종특별자치시"),
    (["11C20401"], [], "대전광역시"),
    (["11H10701"], [], "대구광역시"),
    (["11H20101"], [], "울산광역시"),
    (["11H20201"], [], "부산광역시"),
    (["11F20501"], [], "광주광역시"),
    ([], ["11B20201", "11A00101"], "인천광역시"),
    (["11E00101", "11E00102"], [], "경상북도"),
    ([], ["11B"], "경기도"),
    ([], ["11C10"], "충청북도"),
    ([], ["11C20"], "충청남도"),
    ([], ["11D"], "강원도"),
    ([], ["11F10", "21F1"], "전라북도"),
    ([], ["11F20", "21F2"], "전라남도"),
    ([], ["11G0"], "제주특별자치도"),
    ([], ["11H10"], "경상북도"),
    ([], ["11H20"], "경상남도"),
]
# Province when no rule matches.
OTHER_PROVINCE = "북한"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def decode(c: Column | str, mapping: dict, default: str | None = None) -> Column:
    """Label of a code through a literal map; unknown codes give ``default``."""
    label = F.try_element_at(literal_map(mapping), _col(c))
    return label if default is None else F.coalesce(label, F.lit(default))


def decode_keep(c: Column | str, mapping: dict) -> Column:
    """Label of a code; an unknown code is kept as given."""
    return F.coalesce(decode(c, mapping), _col(c))


def decode_numeric(c: Column | str, mapping: dict[int, str]) -> Column:
    """Decode an integer code given as text such as ``2`` or ``2.0``.

    Codes that are not whole numbers, or not in the table, stay as given.
    """
    text = _col(c)
    number = text.try_cast("double")
    whole = F.when(number == F.floor(number), number.try_cast("int"))
    label = F.try_element_at(literal_map(mapping), whole)
    return F.coalesce(label, text)


def replace_whole(c: Column | str, aliases: dict[str, str]) -> Column:
    """Replace whole values found in ``aliases``; others stay."""
    return F.coalesce(F.try_element_at(literal_map(aliases), _col(c)), _col(c))


def province_of_region(reg_id: Column | str, rules=PROVINCE_RULES, default=OTHER_PROVINCE) -> Column:
    """Province label of a forecast region id by the ordered rules."""
    rid = _col(reg_id)
    expr = None
    for exact, prefixes, label in rules:
        cond = None
        for e in exact:
            c = rid == F.lit(e)
            cond = c if cond is None else cond | c
        for p in prefixes:
            c = rid.startswith(p)
            cond = c if cond is None else cond | c
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)

"""A made-up directory with one branch for each rule of name resolution.

Heads and aliases are (order, name, ...), branches (code, name, expected head).
"""

HEADS = [(10, "北辰"), (20, "北辰信託"), (30, "Orion Desk"), (40, "臺灣橙"), (50, "&#x6E90;流")]

ALIASES = [(1, "北斗", "北辰信託"), (2, "北斗七", "Orion Desk"), (3, "Ori", "不存在行")]

BRANCHES = [
    ("001", "北辰信託港口", "北辰信託"),           # the longest head name, without any delimiter
    ("002", "北 辰-山城", "北辰"),                 # ordinary spaces don't count
    ("003", "北　辰-海濱", None),                  # wide ones do
    ("004", "OrionDesk/3", "Orion Desk"),          # the head's name comes out as it is listed
    ("005", "oriondesk", None),                    # letter case counts
    ("006", "台灣橙-南口", "臺灣橙"),              # one variant character is folded
    ("007", "&amp;#28304;流中站", "&#x6E90;流"),   # branch names are decoded twice, heads once
    ("008", "北斗七星店", "北辰信託"),             # the first alias wins, not the longest
    ("009", "Orient", "不存在行"),                 # an alias may stand for a head that isn't listed
    ("010", "南極", None),
    ("011", None, None),
]

# A firm listed twice, one without a group, and one that is spelled unlike its head.
GROUPS = [("北辰", "辰系"), ("北辰信託", "辰系"), ("北辰信託", "Trust Circle"), ("Orion Desk", "Circle (pending)"),
          ("臺灣橙", None), ("源流", "水系")]

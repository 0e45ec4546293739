"""Generic DataFrame transformations that are independent of any particular table.

Operators that learn from data provide a ``fit_*`` function returning a small immutable model with a lazy
``transform``. Only statistics are collected to the driver. NaN is treated as missing throughout.
"""

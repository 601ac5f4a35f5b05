"""Generic DataFrame -> DataFrame operators.

They take column names as arguments and know nothing about retail; the
warehouse in :mod:`starmart.plans` composes them.
"""

"""Operators that prepare text corpora for language-model training.

Functions of this package that run in Python workers are shipped with their
code, so workers need only the third-party libraries.  ``packing`` alone keeps
its tokenizer from task to task, and so needs the package on every worker.
"""

from claimlens.functions.shipping import ship_by_value

ship_by_value(__name__)

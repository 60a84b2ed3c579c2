"""DataFrame-to-DataFrame building blocks of the dashboard.

Operators are lazy: none of them runs a job except where noted (the size
check of a broadcast dimension and the early validation of a search
pattern). They take the view they are defined on: the stored tenders, the
*filtered* view, the *located* view or the *searched* view.
"""

"""Operators for preparing text corpora: quality scoring and rules, duplicate
removal, benchmark decontamination, license scans, URL filters, archive
revisits, chat formatting and source mixing."""

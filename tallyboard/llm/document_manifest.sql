WITH found_leaves AS ${document_leaves}
FROM ${verified_leaves}

SELECT document_id, member_name, member_value, member_type FROM purchase_members WHERE record_index = 0

SELECT code FROM code_lists WHERE list_name = 'duplicate_facility'

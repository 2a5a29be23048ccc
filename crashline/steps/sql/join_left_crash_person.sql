SELECT * FROM ${build_incidents}
